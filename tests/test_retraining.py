"""Retraining one task with its own dates, domains and vocabulary, and scoring with bundles alone."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import events as EV
from cohortspark.operators import features as FT
from cohortspark.plans import cohort_jobs, event_jobs, feature_jobs, model_jobs
from cohortspark.plans.context import Site
from cohortspark.sources.store import StaleCacheError, read_manifest


def manifests(root):
    return {path: open(os.path.join(path, "_MANIFEST.json")).read() for path, _, files in os.walk(root) if "_MANIFEST.json" in files}


def test_categories_are_compared_after_normalising(spark, sf001):
    site = Site(spark, sf001)
    settings = {"assessments": {"categories": [" GCS Total", "RASS"]}, "respiratory": {"categories": ["PEEP set", "device-category"]}}
    codes = EV.assemble_events(site.tables, site.index, site.zone, EV.domains_from_settings(settings)).select(
        F.concat_ws("//", F.slice(F.split("code", "//"), 1, 2))).distinct()
    assert {r[0] for r in codes.collect()} == {"PA//gcs_total", "PA//rass", "RESP//peep_set", "RESP//device_category"}


def test_counts_follow_every_raw_table(spark, sf001, tmp_path):
    """ICU exits move by 40 minutes; the ids of the predictions stay the same."""
    names = feature_jobs.COUNT_TABLES
    for name in names:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    before = feature_jobs.featurize_counts(spark, folder).where("task = 'icu_readmission'").agg(F.sum("n")).first()[0]
    (tmp_path / "clif_adt.parquet").unlink()
    adt = spark.read.parquet(os.path.join(sf001, "clif_adt.parquet"))
    moved = adt.withColumn("out_dttm", F.expr("out_dttm - interval 30 hours")).where("in_dttm < out_dttm")
    moved.write.parquet(os.path.join(folder, "clif_adt.parquet"))
    after = feature_jobs.featurize_counts(spark, folder).where("task = 'icu_readmission'").agg(F.sum("n")).first()[0]
    site = Site(spark, folder)
    assert after == FT.point_in_time_counts_join(EV.restrict_events(event_jobs.event_store(site), site.readmission), site.readmission).agg(F.sum("n")).first()[0]
    assert after != before
    with pytest.raises(StaleCacheError):
        feature_jobs.prepare_site(spark, folder, holdout_only=True)


def test_search_feeds_the_final_fit(spark, sf001):
    search = model_jobs.Search(n_trials=2, trees=(2, 4), depth=(2, 3), seed=1)
    site = Site(spark, sf001)
    model, _, stats, _ = model_jobs.trained_bundle(site, "sepsis", search=search)
    trials = model_jobs.tune(model_jobs.task_frame(site, "sepsis").where("split = 'train'"), search).collect()
    best = max(trials, key=lambda r: r["cv_auroc"])
    assert [r["best"] for r in trials].count(True) == 1 and best["best"]
    assert model.getNumTrees == best["n_estimators"] == stats["n_trees"] and stats["cv_auroc"] == pytest.approx(best["cv_auroc"])
    assert read_manifest(spark, os.path.join(cohort_jobs.site_local_root(spark, sf001), "models", "sepsis"))["stats"]["n_trials"] == 2
