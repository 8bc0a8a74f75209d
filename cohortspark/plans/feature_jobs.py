"""Feature jobs: point-in-time counts per task, the cached counts, vocabulary alignment,
sparse feature rows and the audits that check them."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import md5_prefix_decimal
from ..operators import cohorts as C
from ..operators import events as EV
from ..operators import features as FT
from ..session import broadcast_if_small
from ..sources.site_tables import source_listing
from ..sources.store import StaleCacheError, read_manifest, store_once
from .cohort_jobs import build_cohorts, site_local_root
from .context import Site
from .event_jobs import EVENT_TABLES, event_store

ENCOUNTER = "hospitalization_join_id"
GHOST_FEATURE = "MED_INT//ghostdrug"
#: Every raw table that decides which predictions a cohort has and what is counted for them.
COUNT_TABLES = sorted({*Site.COHORT_TABLES, *EVENT_TABLES})


def prediction_set_key(cohort: DataFrame) -> list:
    """Order-free identity of a cohort's predictions: row count and md5-prefix sum of ids with their times."""
    keyed = F.concat_ws("|", "prediction_id", F.col("prediction_dttm").cast("string"))
    row = cohort.agg(F.count(F.lit(1)).alias("n"), F.sum(md5_prefix_decimal(keyed)).alias("h")).first()
    return [int(row["n"]), str(row["h"] or 0)]


def task_counts(events: DataFrame, cohort: DataFrame, cmap: DataFrame | None = None, keep: tuple = (),
                starts: DataFrame | None = None) -> DataFrame:
    """Counts of one task: events restricted to the cohort's encounters, code map judged over them
    unless one is given. With ``starts``, their ``first_slices``, events are those that
    ``dealt_events`` keeps for several tasks."""
    scoped = EV.restrict_events(events, cohort) if starts is None else events
    return FT.point_in_time_counts(scoped, cohort, FT.code_map(scoped) if cmap is None else cmap, keep=keep, starts=starts)


def cached_counts(site: Site, task: str, cohort: DataFrame, events: DataFrame, scope: str = "all",
                  cmap: DataFrame | None = None, area: str = "counts", counts: DataFrame | None = None,
                  starts: DataFrame | None = None, **settings) -> DataFrame:
    """Counts of a task and their encounters, stored with the cohort's row count and prediction fingerprint.

    A stored count of the same raw tables but of another cohort is refused with
    StaleCacheError rather than silently reused or replaced. Once any raw table has
    changed, everything is counted anew. ``counts`` are the rows to store if they are known
    already, as after a refresh.
    """
    path = os.path.join(site_local_root(site.spark, site.site_dir), area, task)
    key = {"scope": scope, "predictions": prediction_set_key(cohort),
           "sources": source_listing(site.spark, site.site_dir, COUNT_TABLES), **settings}
    m = read_manifest(site.spark, path)
    if m is not None and m["key"].get("sources") == key["sources"] and any(m["key"].get(k) != key[k] for k in ("scope", "predictions")):
        raise StaleCacheError(f"cached counts of {task} were built for other predictions "
                              f"({m.get('key')} != {key}); rebuild them under a new root")
    return store_once(site.spark, lambda: task_counts(events, cohort, cmap, (ENCOUNTER,), starts) if counts is None else counts, path, key)


def _stored_cohorts(spark, site_dir) -> dict:
    cohorts = build_cohorts(spark, site_dir)
    return {t: cohorts.filter(F.col("task") == t) for t in C.TASKS}


def featurize(spark: SparkSession, site_dir: str, holdout_only: bool = False, keep: tuple = ()) -> DataFrame:
    """Counts of every task, (task, prediction_id, feature, n) and what ``keep`` names; stages reuse finished outputs.

    With ``holdout_only``, only the encounters of test rows are extracted, and whether a code is
    numeric is judged over these alone, so a feature's name can differ from the full run's.
    """
    site = Site(spark, site_dir)
    cohorts = _stored_cohorts(spark, site_dir)
    if holdout_only:
        cohorts = {t: c.filter(F.col("split") == "test") for t, c in cohorts.items()}
        scope_enc = reduce(DataFrame.unionByName, [c.select("hospitalization_join_id") for c in cohorts.values()])
        events = event_store(site, scope_enc.distinct(), scope="holdout")
        scope = "holdout"
    else:
        events = event_store(site)
        scope = "all"
    # one count job per task, submitted concurrently; they share one shuffle of the events and what is known of these
    together = reduce(DataFrame.unionByName, cohorts.values())
    scoped = EV.restrict_events(events, together)
    dealt, maps = FT.dealt_events(scoped, together).persist(), FT.code_maps(scoped, together).persist()
    starts = FT.first_slices(dealt).persist()
    maps.count(), starts.count()  # filled before the tasks ask for them side by side
    with ThreadPoolExecutor(max_workers=len(cohorts)) as pool:
        stored = list(pool.map(lambda tc: cached_counts(site, tc[0], tc[1], dealt, scope, maps.filter(F.col("task") == tc[0]), starts=starts),
                               cohorts.items()))
    for kept in (starts, maps, dealt):
        kept.unpersist()
    parts = [df.select(F.lit(t).alias("task"), "prediction_id", "feature", "n", *keep) for t, df in zip(cohorts, stored)]
    from ..sources.store import read_manifest as _rm, write_shareable
    from .cohort_jobs import shareable_root
    from .event_jobs import store_path
    store_key = (_rm(spark, os.path.join(store_path(spark, site_dir, scope), "events")) or {}).get("data")
    store_once(spark, lambda: EV.code_registry(events), os.path.join(shareable_root(spark, site_dir), "code_registry", scope),
               {"store": store_key}, write_shareable)
    return reduce(DataFrame.unionByName, parts)


def featurize_counts(spark, site_dir):
    return featurize(spark, site_dir)


def prepare_site(spark, site_dir, holdout_only: bool = False):
    """Cohorts, event store and counts for all tasks at one site; a rerun resumes from finished stages."""
    return featurize(spark, site_dir, holdout_only)


def feature_shares(counts: DataFrame, rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Per (task, feature), the rows that have the feature; per task, all rows, those without any count included.

    ``rows`` are all rows of their encounters, so counts are picked by encounter: these are far fewer than predictions.
    """
    encounters = broadcast_if_small(rows.select("task", ENCOUNTER).distinct())
    having = counts.join(encounters, ["task", ENCOUNTER], "left_semi").groupBy("task", "feature").agg(F.count(F.lit(1)).alias(f"_{name}"))
    return having, rows.groupBy("task").agg(F.count(F.lit(1)).alias(f"_{name}_rows"))


def site_feature_shift(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Per task and feature, the share of rows having it among a source site's train rows and a target site's test rows.

    These are the rows that a model learns from and those that it will score. A feature that
    one site never records has the share 0 there; a task without such rows has none. Each site
    is counted from its own tables, and only shares are compared.
    """
    sides = (("source", source_dir, featurize(spark, source_dir, keep=(ENCOUNTER,)), "train"),
             ("target", target_dir, featurize(spark, target_dir, holdout_only=True, keep=(ENCOUNTER,)), "test"))
    parts = [feature_shares(counts, build_cohorts(spark, site).filter(F.col("split") == split), name) for name, site, counts, split in sides]
    out = parts[0][0].join(parts[1][0], ["task", "feature"], "full")
    for name, (_, rows) in zip(("source", "target"), parts):
        out = out.join(rows, "task", "left").withColumn(f"{name}_share", F.coalesce(F.col(f"_{name}"), F.lit(0)) / F.col(f"_{name}_rows"))
    return out.select("task", "feature", "source_share", "target_share", (F.col("target_share") - F.col("source_share")).alias("shift"))


def point_in_time_counts(spark, site_dir):
    site = Site(spark, site_dir)
    return task_counts(event_store(site), site.mortality)


def hourly_point_in_time_counts(spark, site_dir):
    site = Site(spark, site_dir)
    return task_counts(event_store(site), site.sepsis)


def store_vocab(site: Site) -> DataFrame:
    """The vocabulary of the whole event store, stored once beside it."""
    from ..sources.store import read_manifest as _rm
    from .event_jobs import store_path
    events = event_store(site)
    path = store_path(site.spark, site.site_dir)
    key = {"store": (_rm(site.spark, os.path.join(path, "events")) or {}).get("data")}
    return store_once(site.spark, lambda: FT.build_vocab(FT.code_map(events)), os.path.join(path, "vocab"), key)


def align_vocab(spark, site_dir):
    """Counts placed at a supplied vocabulary's positions (reverse binary order plus an unseen feature)."""
    site = Site(spark, site_dir)
    feats = [r["feature"] for r in store_vocab(site).orderBy(F.col("idx").desc()).collect()] + [GHOST_FEATURE]
    vocab = spark.createDataFrame(list(zip(feats, range(len(feats)))), "feature string, idx int")
    counts = task_counts(event_store(site), site.mortality)
    return FT.align_vocab(counts, vocab)


def feature_vectors(spark, site_dir):
    site = Site(spark, site_dir)
    counts = task_counts(event_store(site), site.mortality)
    return FT.feature_vectors(site.mortality, counts, store_vocab(site))


def training_frame_of(cohort: DataFrame, label_col: str, vectors: DataFrame) -> DataFrame:
    """Keys, split and label joined to feature rows; age appended as the last column.

    Cells become doubles; age goes at index width-1 when non-null and non-zero
    (null and 0 are both unstored); a null label becomes 0.
    """
    age = F.col("age_at_admission")
    v = vectors.select("prediction_id", (F.col("width") + 1).alias("width"),
                       F.transform_values("cells", lambda k, n: n.cast("double")).alias("_cells"))
    j = cohort.select("prediction_id", "hospitalization_id", "hospitalization_join_id", "split",
                      F.coalesce(F.col(label_col), F.lit(0)).cast("int").alias("label"), "age_at_admission").join(
        v, "prediction_id")
    with_age = F.map_concat("_cells", F.create_map((F.col("width") - 1).cast("int"), age))
    return j.select("prediction_id", "hospitalization_id", "hospitalization_join_id", "split", "label",
                    F.col("width").cast("int").alias("width"),
                    F.when(age.isNotNull() & (age != 0), with_age).otherwise(F.col("_cells")).alias("cells"))


def training_frame(spark, site_dir):
    site = Site(spark, site_dir)
    return training_frame_of(site.mortality, "label_mortality", feature_vectors(spark, site_dir))


def matrix_stats(spark, site_dir):
    """Rows, vocabulary columns and stored cells of each task's matrix (age not counted)."""
    site = Site(spark, site_dir)
    vocab = store_vocab(site)
    n_cols = vocab.count()
    counts = featurize(spark, site_dir)
    stored = counts.join(vocab.select("feature"), "feature", "left_semi").groupBy("task").agg(
        F.count(F.lit(1)).alias("n_stored"))
    from .cohort_jobs import all_tasks
    rows = build_cohorts(spark, site_dir).groupBy("task").agg(F.count(F.lit(1)).alias("n_rows"))
    return (all_tasks(spark).join(rows, "task", "left").join(stored, "task", "left")
            .select("task", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.lit(n_cols).cast("long").alias("n_cols"),
                    F.coalesce("n_stored", F.lit(0)).cast("long").alias("n_stored")))


def leakage_audit(spark, site_dir):
    """Summed counts per prediction against an independent count of the events before it.

    The second count is a running sum over all event times, so an event that is counted at or
    after its prediction shows up as a mismatch.
    """
    site = Site(spark, site_dir)
    counts = featurize(spark, site_dir)
    cohorts = build_cohorts(spark, site_dir).select("task", "prediction_id", "hospitalization_join_id", "prediction_dttm")
    sums = counts.groupBy("task", "prediction_id").agg(F.sum("n").alias("_sum"))
    earlier = FT.events_before(event_store(site), cohorts).withColumnRenamed("n", "_earlier")
    summed = F.coalesce("_sum", F.lit(0))
    found = (cohorts.join(sums, ["task", "prediction_id"], "left").join(earlier, ["hospitalization_join_id", "prediction_dttm"], "left")
             .groupBy("task").agg(F.count(F.lit(1)).alias("n_predictions"), F.sum(summed).cast("long").alias("total_count"),
                                  F.count_if(summed != F.coalesce("_earlier", F.lit(0))).alias("n_mismatch")))
    tasks = spark.createDataFrame([(t,) for t in C.TASKS], "task string")
    return tasks.join(found, "task", "left").fillna(0)
