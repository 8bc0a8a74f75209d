"""Write-once stores, stale-cache refusal, shareable outputs and vocabulary files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cohortspark.plans import event_jobs
from cohortspark.sources.store import StaleCacheError, read_manifest, write_once, write_shareable


def test_write_once_reuses_and_rebuilds(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5)
    a = write_once(df, path, {"k": 1})
    first = read_manifest(spark, path)["data"]
    write_once(spark.range(7), path, {"k": 1})
    assert read_manifest(spark, path)["data"] == first and a.count() == 5
    b = write_once(spark.range(7), path, {"k": 2})
    assert b.count() == 7 and read_manifest(spark, path)["data"] != first


def test_interrupted_write_is_rebuilt(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(os.path.join(path, "part-interrupted"))  # data without a manifest
    out = write_once(spark.range(4), path, {"k": 1})
    assert out.count() == 4 and read_manifest(spark, path)["data"] != "part-interrupted"


def test_shareable_refuses_ids(spark, tmp_path):
    with pytest.raises(ValueError):
        write_shareable(spark.range(2).withColumnRenamed("id", "patient_id"), str(tmp_path / "s"), {})
    write_shareable(spark.range(2).withColumnRenamed("id", "n"), str(tmp_path / "s2"), {})


def test_event_store_skips_unchanged_and_counts_guard(spark, sf001):
    from cohortspark.plans import feature_jobs, event_jobs
    from cohortspark.plans.context import Site
    s1 = event_jobs.build_event_store(spark, sf001)
    path = os.path.join(event_jobs.store_path(spark, sf001), "events")
    m1 = read_manifest(spark, path)
    s2 = event_jobs.build_event_store(spark, sf001)
    assert read_manifest(spark, path) == m1 and s1.count() == s2.count()
    site = Site(spark, sf001)
    full = feature_jobs.featurize_counts(spark, sf001)
    assert full.count() > 0
    cohort = site.mortality.filter(F.col("split") == "test")
    with pytest.raises(StaleCacheError):
        feature_jobs.cached_counts(site, "mortality", cohort, s1, "holdout").count()


def test_prepare_site_holdout_rows(spark, sf001, tmp_path):
    """Features may be named by fewer events, but each test prediction counts as many."""
    from cohortspark.plans import feature_jobs
    from cohortspark.plans.context import Site
    sums = lambda df: df.groupBy("task", "prediction_id").agg(F.sum("n").alias("n"))
    tests = Site(spark, sf001).cohorts.filter(F.col("split") == "test").select("task", "prediction_id")
    want = sums(feature_jobs.prepare_site(spark, sf001)).join(tests, ["task", "prediction_id"]).collect()
    old = spark.conf.get("spark.cohortspark.workRoot")
    spark.conf.set("spark.cohortspark.workRoot", str(tmp_path / "holdout-root"))
    try:
        hold = sums(feature_jobs.prepare_site(spark, sf001, holdout_only=True)).collect()
    finally:
        spark.conf.set("spark.cohortspark.workRoot", old)
    assert sorted(map(tuple, hold)) == sorted(map(tuple, want)) and want


def test_schema_problems_fail(spark, tmp_path):
    import pandas as pd

    from cohortspark.sources.site_tables import SchemaError, read_table
    site = tmp_path / "site"
    site.mkdir()
    pd.DataFrame({"patient_id": ["1"], "sex_category": ["x"]}).to_parquet(site / "clif_patient.parquet")
    pd.DataFrame({"hospitalization_id": ["h"], "patient_id": ["1"]}).to_parquet(site / "clif_hospitalization.parquet")
    pd.DataFrame({"hospitalization_id": ["h"], "recorded_dttm": ["not a time"], "vital_category": ["hr"]}) \
        .to_parquet(site / "clif_vitals.parquet")
    assert read_table(spark, str(site), "clif_patient").count() == 1
    with pytest.raises(SchemaError):
        read_table(spark, str(site), "clif_hospitalization")  # admission_dttm missing
    with pytest.raises(SchemaError):
        read_table(spark, str(site), "clif_vitals")  # recorded_dttm is text


def test_stored_cohorts_are_not_split_again(spark, sf001, monkeypatch):
    from cohortspark.operators import cohorts as C
    from cohortspark.plans import cohort_jobs
    first = cohort_jobs.build_cohorts(spark, sf001).count()
    monkeypatch.setattr(C, "block_split", lambda *a: pytest.fail("split again"))
    assert cohort_jobs.build_cohorts(spark, sf001).count() == first > 0


def test_stored_events_and_counts_are_not_prepared_again(spark, sf001, monkeypatch):
    from cohortspark.operators import cohorts as C
    from cohortspark.operators import events as EV
    from cohortspark.plans import cohort_jobs, feature_jobs
    first = feature_jobs.featurize_counts(spark, sf001).count()
    for module, name in ((EV, "assemble_events"), (C, "encounter_profile"), (feature_jobs, "task_counts"), (cohort_jobs, "table_one_of")):
        monkeypatch.setattr(module, name, lambda *a, **k: pytest.fail("prepared again"))
    assert feature_jobs.featurize_counts(spark, sf001).count() == first > 0


def test_event_store_has_more_files_for_larger_tables(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(event_jobs, "BYTES_PER_FILE", 2_000)
    old = spark.conf.get("spark.cohortspark.workRoot")
    spark.conf.set("spark.cohortspark.workRoot", str(tmp_path))
    try:
        events = event_jobs.build_event_store(spark, sf001)
        assert len(events.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.cohortspark.workRoot", old)
