"""What a site shares after scoring: report files, table one and the code registry of every task, checked as written."""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts as C
from ..operators import evaluation as EV
from ..operators import events as EVT
from ..operators import metrics as M
from .cohort_jobs import build_cohorts, shareable_root, table_one_of
from .context import Site
from .event_jobs import event_store
from .report_jobs import NON_SEPSIS, eval_rows, write_report, write_tables

#: Columns that count rows, stays or events.
COUNTS = {"n", "n_pos", "tp", "fp", "tn", "fn", "n_stays", "n_pos_stays", "n_detected", "detected", "event_count"}
EVERY_TASK = ["table1", "codes"]
REPORT_FILES = {"discrimination": C.TASKS, "fairness": C.TASKS, "calibration": NON_SEPSIS, "dca": NON_SEPSIS, "leadtime": EV.LANDMARK_TASKS}


class UnsafeUploadError(RuntimeError):
    """The shared files aren't what a site may send."""


def upload_root(spark: SparkSession, site_dir: str) -> str:
    return os.path.join(shareable_root(spark, site_dir), "upload")


def write_upload(spark: SparkSession, site_dir: str) -> None:
    """Write every file that a site shares, below one folder per task."""
    root, site = upload_root(spark, site_dir), Site(spark, site_dir)
    write_report(spark, root, eval_rows(spark, site_dir), C.TASKS)
    cohorts, events = build_cohorts(spark, site_dir), event_store(site)
    for task in C.TASKS:
        cohort = cohorts.filter(F.col("task") == task)
        tables = {"table1": table_one_of(cohort, "label"), "codes": EVT.code_registry(EVT.restrict_events(events, cohort))}
        for name, table in tables.items():
            write_tables(spark, os.path.join(root, task, f"{name}.json"), {name: [r.asDict() for r in table.collect()]})


def _files(spark: SparkSession, root: str) -> dict:
    """(task, file) -> text of everything in the upload folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return {}
    texts = spark.read.text([str(f.getPath()) for f in found], wholetext=True).select(F.input_file_name().alias("path"), "value")
    return {tuple(r["path"].removesuffix(".json").split("/")[-2:]): r["value"] for r in texts.collect()}


def _site_ids(spark: SparkSession, site_dir: str) -> DataFrame:
    """Every patient, stay, encounter and prediction id of the site, as text in ``id``."""
    site = Site(spark, site_dir)
    ids = [site.index.select(F.explode(F.array("patient_id", "hospitalization_id", "hospitalization_join_id"))),
           build_cohorts(spark, site_dir).select("prediction_id"), site.tables.risk_scores.select("hospitalization_id")]
    return reduce(DataFrame.union, ids).toDF("id")


def inspect_upload(spark: SparkSession, site_dir: str) -> DataFrame:
    """One row per (task_name, file) that is expected or there, from the written files.

    found: whether it is there; n_leads: distinct leads in it, null for table one and codes;
    n_ids: text values that equal an id of the site; n_small: counts from 1 to 9.
    """
    scored = {r[0] for r in eval_rows(spark, site_dir).select("task_name").distinct().collect()}
    expected = {(t, f) for t in C.TASKS for f in EVERY_TASK} | {(t, f) for f, tasks in REPORT_FILES.items() for t in tasks if t in scored}
    files, texts, rows = _files(spark, upload_root(spark, site_dir)), [], []
    for key in sorted(expected | files.keys()):
        leads, small = set(), 0
        tables = json.loads(files[key]) if key in files else {}
        for row in [tables.pop("metadata", None) or {}, *(r for t in tables.values() for r in t)]:
            leads |= {row["lead"]} if "lead" in row else set()
            small += sum(k in COUNTS and isinstance(v, (int, float)) and 0 < v < M.SMALL_CELL for k, v in row.items())
            texts += [(*key, v) for x in row.values() for v in (x if isinstance(x, list) else [x]) if isinstance(v, str)]
        rows.append((*key, key in files, len(leads) if key[1] not in EVERY_TASK and key in files else None, small))
    kinds = "task_name string, file string"
    ids = (spark.createDataFrame(texts, f"{kinds}, id string").join(_site_ids(spark, site_dir), "id", "left_semi")
           .groupBy("task_name", "file").agg(F.count(F.lit(1)).alias("n_ids")))
    return spark.createDataFrame(rows, f"{kinds}, found boolean, n_leads int, n_small long").join(ids, ["task_name", "file"], "left").select(
        "task_name", "file", "found", "n_leads", F.coalesce("n_ids", F.lit(0)).alias("n_ids"), "n_small")


def check_upload(spark: SparkSession, site_dir: str) -> DataFrame:
    """Write all shared files, then inspect them as written; a missing, unexpected or unsafe file is an error."""
    write_upload(spark, site_dir)
    found = inspect_upload(spark, site_dir)
    rows = found.collect()
    bad = [f"{r['task_name']}/{r['file']}" for r in rows if not r["found"] or r["n_ids"] or r["n_small"]
           or r["task_name"] not in REPORT_FILES.get(r["file"], C.TASKS if r["file"] in EVERY_TASK else ())]
    if bad:
        raise UnsafeUploadError(f"missing, unexpected or unsafe: {', '.join(bad)}")
    return spark.createDataFrame(rows, found.schema)
