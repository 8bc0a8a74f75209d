"""Cohort jobs: encounters, grids, the five task cohorts, splits and their summaries."""

from __future__ import annotations

import hashlib
import os
import sys
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import to_site_time
from ..operators import cohorts as C
from ..operators import encounters as E
from ..session import work_root
from ..sources.schemas import CLINICAL_TABLES
from ..sources.site_tables import quarantine, source_listing, table_quality
from ..sources.store import store_once, write_once, write_shareable
from .context import Site

SPLIT_GROUPS = ["train", "test", "all"]

# Python workers need not import this package: functions shipped to them are pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
SMALL_CELL = 10


def site_local_root(spark, site_dir):
    return os.path.join(work_root(spark, site_dir), "site_local")


def shareable_root(spark, site_dir):
    return os.path.join(work_root(spark, site_dir), "shareable")


# ---------------------------------------------------------------- loading

def read_site_tables(spark: SparkSession, site_dir: str) -> DataFrame:
    """Rows read, rows missing a required value and repeated rows per site table.

    Each file is checked against its declared schema (a missing required column
    or another type is an error). Rows missing a required value are written to a
    quarantine table per source, beside the other site-local outputs.
    """
    site = Site(spark, site_dir)
    listing = source_listing(spark, site_dir, CLINICAL_TABLES)
    root = os.path.join(site_local_root(spark, site_dir), "quarantine")
    parts = []
    for name in CLINICAL_TABLES:
        df = site.tables[name]
        write_once(quarantine(df, name), os.path.join(root, name), {"sources": listing})
        parts.append(table_quality(df, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def localize_time(spark: SparkSession, site_dir: str) -> DataFrame:
    """Vital-sign times converted once from UTC instants to the site wall clock."""
    site = Site(spark, site_dir)
    return site.tables.vitals.select("hospitalization_id", "recorded_dttm",
                                     to_site_time("recorded_dttm", site.zone).alias("local_dttm"))


# ---------------------------------------------------------------- encounters

def stitch_encounters(spark: SparkSession, site_dir: str) -> DataFrame:
    return Site(spark, site_dir).index


def expand_members(spark: SparkSession, site_dir: str) -> DataFrame:
    """Member stays of the stays named in the shipped scores (siblings included)."""
    site = Site(spark, site_dir)
    return E.expand_members(site.tables.risk_scores.select("hospitalization_id"), site.index)


def attach_encounter(spark: SparkSession, site_dir: str) -> DataFrame:
    site = Site(spark, site_dir)
    labs = site.tables.labs.select("hospitalization_id", "lab_result_dttm", "lab_category", "lab_value")
    return E.attach_encounter(labs, site.index)


def icu_segments(spark: SparkSession, site_dir: str) -> DataFrame:
    return Site(spark, site_dir).icu


def daily_grid(spark: SparkSession, site_dir: str) -> DataFrame:
    return Site(spark, site_dir).daily


def hourly_grid(spark: SparkSession, site_dir: str) -> DataFrame:
    return Site(spark, site_dir).hourly


# ---------------------------------------------------------------- cohorts

def prediction_keys(spark: SparkSession, site_dir: str) -> DataFrame:
    return Site(spark, site_dir).mortality_keys.select(
        "prediction_id", "hospitalization_id", "hospitalization_join_id", "prediction_dttm", "window_number",
        "age_at_admission", *C.DEMOGRAPHICS)


def block_split(spark: SparkSession, site_dir: str) -> DataFrame:
    return C.block_split(Site(spark, site_dir).daily)


def date_split(spark: SparkSession, site_dir: str, train_end: str = "2024-04-30",
               test_start: str = "2024-06-01") -> DataFrame:
    return C.date_split(Site(spark, site_dir).daily, train_end, test_start)


def cohort_mortality(spark, site_dir):
    return Site(spark, site_dir).mortality


def cohort_ltach(spark, site_dir):
    return Site(spark, site_dir).ltach


def cohort_extubation(spark, site_dir):
    return Site(spark, site_dir).extubation


def antibiotic_onset(spark, site_dir):
    return Site(spark, site_dir).onset


def cohort_sepsis(spark, site_dir):
    return Site(spark, site_dir).sepsis


def cohort_readmission(spark, site_dir):
    return Site(spark, site_dir).readmission


# ---------------------------------------------------------------- summaries

def cohort_counts_of(cohorts: DataFrame, index: DataFrame) -> DataFrame:
    """Rows, encounters and member hospitalizations per (task, split group); empty groups give zeros."""
    spark = cohorts.sparkSession
    tagged = cohorts.select("task", "hospitalization_join_id", F.explode(F.array("split", F.lit("all"))).alias("split_group"))
    rows = tagged.groupBy("task", "split_group").agg(F.count(F.lit(1)).alias("n_rows"),
                                                      F.countDistinct("hospitalization_join_id").alias("n_encounters"))
    stays = (tagged.select("task", "split_group", "hospitalization_join_id").distinct()
             .join(index.select("hospitalization_join_id", "hospitalization_id"), "hospitalization_join_id")
             .groupBy("task", "split_group").agg(F.countDistinct("hospitalization_id").alias("n_hospitalizations")))
    grid = spark.createDataFrame([(t, g) for t in C.TASKS for g in SPLIT_GROUPS], "task string, split_group string")
    return (grid.join(rows, ["task", "split_group"], "left").join(stays, ["task", "split_group"], "left")
            .select("task", "split_group", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                              for c in ["n_rows", "n_encounters", "n_hospitalizations"]]))


def table_one_of(cohort: DataFrame, label_col: str) -> DataFrame:
    """Characteristics per (split group, label group): rows, stays, age quartiles, category shares.

    Age quartiles are exact lower percentiles (percentile_disc: the smallest age
    with at least p of the rows at or below it); the aggregate keeps one count per
    distinct age, so its state stays small however many rows a group has. Their n is the
    group's rows with an age, and like all cells they are hidden below ten.
    """
    base = cohort.select(
        "hospitalization_join_id", "age_at_admission",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in C.DEMOGRAPHICS],
        F.explode(F.array(F.col("split"), F.lit("all"))).alias("split_group"),
        F.coalesce(F.col(label_col), F.lit(0)).cast("string").alias("_label"),
    ).select("*", F.explode(F.array(F.col("_label"), F.lit("all"))).alias("label_group")).drop("_label")
    g = ["split_group", "label_group"]
    sizes = base.groupBy(*g).agg(F.count(F.lit(1)).alias("_rows"),
                                 F.countDistinct("hospitalization_join_id").alias("_stays"))
    counts = sizes.select(*g, F.explode(F.array(
        F.struct(F.lit("rows").alias("variable"), F.lit("").alias("level"), F.col("_rows").alias("n"),
                 F.lit(None).cast("double").alias("value")),
        F.struct(F.lit("stays").alias("variable"), F.lit("").alias("level"), F.col("_stays").alias("n"),
                 F.lit(None).cast("double").alias("value")))).alias("r")).select(*g, "r.*")
    q = base.groupBy(*g).agg(F.count("age_at_admission").alias("_ages"), *[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY age_at_admission)").alias(k)
                               for k, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]])
    ages = q.select(*g, F.explode(F.array(*[
        F.struct(F.lit("age").alias("variable"), F.lit(k).alias("level"), F.col("_ages").alias("n"),
                 F.col(k).cast("double").alias("value")) for k in ["q1", "median", "q3"]])).alias("r")).select(*g, "r.*")
    cats = (base.select(*g, F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("level"))
                                                  for c in C.DEMOGRAPHICS])).alias("r"))
            .groupBy(*g, "r.variable", "r.level").agg(F.count(F.lit(1)).alias("n"))
            .join(sizes.select(*g, "_rows"), g)
            .select(*g, "variable", "level", "n", (F.col("n") / F.col("_rows")).alias("value")))
    out = counts.unionByName(ages).unionByName(cats)
    small = F.col("n") < SMALL_CELL
    return out.select(*g, "variable", "level",
                      F.when(small, None).otherwise(F.col("n")).cast("long").alias("n"),
                      F.when(small, None).otherwise(F.col("value")).cast("double").alias("value"),
                      small.alias("suppressed"))


def _packed_ids(batches):
    """Runs of ascending ids as compressed text, with the first and the last id of each."""
    for pdf in batches:
        for task, ids in pdf.groupby("task", sort=False)["id"]:
            text = zlib.compress("\n".join(ids).encode("utf-8"), 1)
            yield pd.DataFrame({"task": [task], "first": [ids.iloc[0]], "last": [ids.iloc[-1]], "n": [len(ids)], "ids": [text]})


def _sha1_stream(batches, what: str):
    """Streamed SHA-1 per task over runs of ids arriving in ascending order (one task per key)."""
    state: dict = {}
    for pdf in batches:
        for task, n, ids in zip(pdf["task"], pdf["n"], pdf["ids"]):
            h = state.setdefault(task, [hashlib.sha1(), 0])
            if what == "joined" and h[1]:
                h[0].update(b"\n")
            h[0].update(zlib.decompress(ids))
            if what != "joined":
                h[0].update(b"\n")
            h[1] += n
    if state:
        yield pd.DataFrame({"task": list(state), "n": [v[1] for v in state.values()],
                            "sha1": [v[0].hexdigest() for v in state.values()]})


def ordered_sha1(ids: DataFrame, what: str) -> DataFrame:
    """SHA-1 of each task's ids in binary order.

    SHA-1 over an ordered concatenation is sequential by definition, so one task
    streams all of a key's ids through the hash. They are sorted by all tasks before,
    and packed in runs that take a small part of their size, so that little is left to sort there.
    """
    n = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (ids.repartitionByRange(max(n, 64), "task", "id").sortWithinPartitions("task", "id")
            .mapInPandas(_packed_ids, "task string, first string, last string, n long, ids binary"))
    return (runs.repartition(len(C.TASKS), "task").sortWithinPartitions("task", "first", "last")
            .mapInPandas(lambda it: _sha1_stream(it, what), "task string, n long, sha1 string"))


def fingerprint_of(cohorts: DataFrame) -> DataFrame:
    enc = ordered_sha1(cohorts.select("task", F.col("hospitalization_join_id").alias("id")).distinct(), "joined")
    pred = ordered_sha1(cohorts.select("task", F.col("prediction_id").alias("id")), "terminated")
    empty = hashlib.sha1(b"").hexdigest()
    return (all_tasks(cohorts.sparkSession)
            .join(enc.select("task", F.col("n").alias("n_encounters"), F.col("sha1").alias("encounters_sha1")),
                  "task", "left")
            .join(pred.select("task", F.col("n").alias("n_predictions"), F.col("sha1").alias("predictions_sha1")),
                  "task", "left")
            .select("task", F.coalesce("n_encounters", F.lit(0)).cast("long").alias("n_encounters"),
                    F.coalesce("encounters_sha1", F.lit(empty)).alias("encounters_sha1"),
                    F.coalesce("n_predictions", F.lit(0)).cast("long").alias("n_predictions"),
                    F.coalesce("predictions_sha1", F.lit(empty)).alias("predictions_sha1")))


def build_cohorts(spark: SparkSession, site_dir: str, split_dates: tuple[str, str] | None = None) -> DataFrame:
    """The five task cohorts, written per task to the site-local area, with shareable summaries.

    Table one and cohort counts (small cells suppressed) go to the shareable area.
    Outputs are reused when their key (input listing and settings) is unchanged. With
    ``split_dates``, encounters are split by date and everything is stored apart.
    """
    site = Site(spark, site_dir, split_dates=split_dates)
    key = site.cohort_key
    share = os.path.join(shareable_root(spark, site_dir), site.area)
    # shared encounter tables first, then the task cohorts (each stored by the site) as concurrent jobs
    if not all(map(site.has_cohort, C.TASKS)):
        site.index, site.profile, site.icu_instants, site.mortality
    with ThreadPoolExecutor(max_workers=len(C.TASKS)) as pool:
        stored = list(pool.map(site.cohort, C.TASKS))
    cohorts = C.union_tasks(dict(zip(C.TASKS, stored)))

    def shared_counts():
        numbers = ["n_rows", "n_encounters", "n_hospitalizations"]
        small = F.least(*numbers).between(1, SMALL_CELL - 1)
        return cohort_counts_of(cohorts, site.index).select("task", "split_group", *[
            F.when(F.col(c).between(1, SMALL_CELL - 1), None).otherwise(F.col(c)).alias(c) for c in numbers], small.alias("suppressed"))

    outputs = [(shared_counts, os.path.join(share, "cohort_counts"))] + [
        (partial(table_one_of, df, C.LABEL_COLUMNS[task]), os.path.join(share, task, "table_one"))
        for task, df in zip(C.TASKS, stored)]
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(lambda o: store_once(spark, *o, key, write_shareable), outputs))
    return cohorts


def _cohorts(spark, site_dir):
    return Site(spark, site_dir).cohorts


def all_tasks(spark) -> DataFrame:
    """One row per task, so per-task summaries keep tasks whose cohort is empty."""
    return spark.createDataFrame([(t,) for t in C.TASKS], "task string")


def holdout_encounters(spark, site_dir):
    """Encounters on the test split of any task: the scope of a holdout-only extraction."""
    return (_cohorts(spark, site_dir).filter(F.col("split") == "test")
            .select(F.col("hospitalization_join_id").cast("string").alias("hospitalization_join_id")).distinct())


def cohort_counts(spark, site_dir):
    site = Site(spark, site_dir)
    return cohort_counts_of(site.cohorts, site.index)


def fingerprint(spark, site_dir):
    return fingerprint_of(_cohorts(spark, site_dir))


def split_audit(spark, site_dir):
    """Encounters per split per task, encounters in both (must be 0) and the train share."""
    per = (_cohorts(spark, site_dir).groupBy("task", "hospitalization_join_id")
           .agg(F.max((F.col("split") == "train").cast("int")).alias("tr"),
                F.max((F.col("split") == "test").cast("int")).alias("te")))
    out = per.groupBy("task").agg(F.sum("tr").cast("long").alias("n_train"), F.sum("te").cast("long").alias("n_test"),
                                  F.sum(F.col("tr") * F.col("te")).cast("long").alias("n_shared"))
    out = all_tasks(spark).join(out, "task", "left").select(
        "task", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_train", "n_test", "n_shared"]])
    return out.select("*", F.try_divide(F.col("n_train").cast("double"), F.col("n_train") + F.col("n_test"))
                      .alias("train_ratio"))


def class_weights_of(cohorts: DataFrame) -> DataFrame:
    tr = cohorts.filter(F.col("split") == "train").withColumn("_y", F.coalesce("label", F.lit(0)))
    out = tr.groupBy("task").agg(F.count(F.lit(1)).alias("n_train"), F.count_if(F.col("_y") == 1).alias("n_pos"),
                                 F.count_if(F.col("_y") == 0).alias("n_neg"))
    out = all_tasks(cohorts.sparkSession).join(out, "task", "left").select(
        "task", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_train", "n_pos", "n_neg"]])
    return out.select("task", "n_train", "n_pos", "n_neg",
                      F.when(F.col("n_pos") == 0, F.lit(1.0)).otherwise(F.col("n_neg") / F.col("n_pos"))
                      .alias("pos_weight"))


def class_weights(spark, site_dir):
    return class_weights_of(_cohorts(spark, site_dir))


def table_one(spark, site_dir):
    return table_one_of(Site(spark, site_dir).mortality, "label_mortality")


def approx_age_quartiles(spark, site_dir, accuracy: int = 10_000):
    """Approximate age quartiles per (task, split, label) for very large cohorts (rank error 1/accuracy)."""
    c = _cohorts(spark, site_dir).filter(F.col("age_at_admission").isNotNull())
    q = c.groupBy("task", "split", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age_at_admission", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("task", "split", "label", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))


def split_consistency_of(cohorts: DataFrame) -> DataFrame:
    """Per pair of tasks: encounters in both cohorts and those split differently.

    Splits are drawn per task, so an encounter can train one task's model and
    test another's; this shows how often that happens before models are compared.
    """
    enc = cohorts.select("task", "hospitalization_join_id", "split").distinct()
    a, b = enc.alias("a"), enc.alias("b")
    pairs = a.join(b, (F.col("a.hospitalization_join_id") == F.col("b.hospitalization_join_id"))
                   & (F.col("a.task") < F.col("b.task")))
    return pairs.groupBy(F.col("a.task").alias("task_a"), F.col("b.task").alias("task_b")).agg(
        F.countDistinct("a.hospitalization_join_id").alias("n_shared"),
        F.countDistinct(F.when(F.col("a.split") != F.col("b.split"), F.col("a.hospitalization_join_id")))
        .alias("n_split_differs"))


def split_consistency(spark, site_dir):
    return split_consistency_of(_cohorts(spark, site_dir))


def stitch_quality(spark, site_dir, gap_hours: float = 6.0):
    """One-row review of encounter stitching at a site, before cohorts are built.

    Patients, stays and encounters; stays merged into an earlier stay's
    encounter; stays admitted before an earlier stay of the patient was
    discharged (overlaps); open stays; and stays admitted exactly ``gap_hours``
    after the previous discharge (the boundary case that still merges).
    """
    from pyspark.sql import Window

    from ..functions.timecols import US_PER_HOUR, instant_micros
    site = Site(spark, site_dir)
    hosp = site.tables.hospitalization.join(site.index.select("hospitalization_id", "hospitalization_join_id"),
                                            "hospitalization_id")
    w = Window.partitionBy("patient_id").orderBy("admission_dttm", "hospitalization_id")
    end = F.coalesce(instant_micros("discharge_dttm"), F.lit(E.NEVER))
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = hosp.select("patient_id", "hospitalization_id", "hospitalization_join_id", "discharge_dttm",
                       (instant_micros("admission_dttm") - prev_end).alias("_gap"))
    return rows.agg(
        F.countDistinct("patient_id").alias("n_patients"), F.count(F.lit(1)).alias("n_stays"),
        F.countDistinct("hospitalization_join_id").alias("n_encounters"),
        F.count_if(F.col("hospitalization_id") != F.col("hospitalization_join_id")).alias("n_merged_stays"),
        F.count_if(F.col("_gap") < 0).alias("n_overlapping_stays"),
        F.count_if(F.col("discharge_dttm").isNull()).alias("n_open_stays"),
        F.count_if(F.col("_gap") == int(gap_hours * US_PER_HOUR)).alias("n_gap_exactly_at_limit"))
