"""Streaming jobs: keep the event store, point-in-time counts and a score monitor
current as files arrive.

All three read their source with the file stream source (any file order; late
files are simply later micro-batches) and record progress in a checkpoint
folder, so a stop and restart neither skips nor repeats input:

* the event append uses the Parquet file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* the stateful jobs keep their aggregation state in the checkpoint and write
  each micro-batch's updated keys under a folder named by the batch id; a
  replayed batch finds its folder committed and skips it. The final table keeps,
  per key, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import US_PER_HOUR, floor_div, ntz_micros, to_site_time
from ..operators import events as EV
from ..operators import features as FT
from ..operators.encounters import attach_encounter
from ..operators.evaluation import distinct_scores, threshold_of
from ..session import work_root
from ..sources.schemas import EVENT_COLUMNS, SITE_SCHEMAS
from ..sources.store import read_text, write_text
from ..plans.context import Site


def stream_root(spark: SparkSession, site_dir: str, name: str) -> str:
    return os.path.join(work_root(spark, site_dir), "streams", name)


def read_stream(spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one table as they land in ``landing_dir``.

    Files and folders of part files are matched by name (``<table>*.parquet``), so one
    landing folder can receive several tables; each new file is read once, in any
    arrival order.
    """
    reader = spark.readStream.schema(SITE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{landing_dir}/{table}*.parquet")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------------ event append

def stream_event_append(spark: SparkSession, site_dir: str) -> DataFrame:
    """Standardised vital-sign events appended to the store as vital-sign files arrive."""
    site = Site(spark, site_dir)
    root = stream_root(spark, site_dir, "vital_events")
    vitals = read_stream(spark, site_dir, "clif_vitals")
    events = EV.emit_domain(vitals, EV.domain_by_name("vitals"), site.index, site.zone)
    _run(events.writeStream.format("parquet").outputMode("append").option("path", os.path.join(root, "data")),
         os.path.join(root, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "data")).select(*EVENT_COLUMNS)


# ------------------------------------------------------------------ keyed updates

def _batch_writer(root: str):
    """foreachBatch sink: each batch's rows in a folder of their own, committed by a file that names it."""
    def write(df: DataFrame, batch_id: int) -> None:
        commit = f"{root}/commits/{batch_id}"
        if read_text(df.sparkSession, commit) is not None:
            return
        attempt = os.urandom(6).hex()
        df.write.mode("errorifexists").parquet(f"{root}/rows/batch={batch_id}/attempt=a{attempt}")
        write_text(df.sparkSession, commit, f"{batch_id} a{attempt}")
    return write


def latest_per_key(spark: SparkSession, root: str, keys: list, schema: str) -> DataFrame:
    """The committed update rows, newest batch per key. All batches are read as one table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/commits")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    part = F.split("value", " ")
    commits = spark.read.text(f"{root}/commits").select(part[0].cast("long").alias("batch"), part[1].alias("attempt"))
    rows = spark.read.schema(f"{schema}, batch long, attempt string").parquet(f"{root}/rows").join(F.broadcast(commits), ["batch", "attempt"])
    columns = [c for c in rows.columns if c not in ("batch", "attempt", *keys)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("_row"))
    return latest.select(*keys, "_row.*")


# ------------------------------------------------------------------ hourly counts

def stream_hourly_counts(spark: SparkSession, site_dir: str, slice_us: int = US_PER_HOUR) -> DataFrame:
    """Point-in-time vital-sign counts for the hourly sepsis predictions, kept current as vitals stream in.

    Each arriving event is placed at the rank of the first prediction that can
    see it (static per-encounter slice tables, as in the batch sweep); the stream
    keeps counts per (encounter, feature, rank) as state, so a late event updates
    every later prediction. Cumulative counts per prediction are derived from
    that state.
    """
    site = Site(spark, site_dir)
    root = stream_root(spark, site_dir, "hourly_vital_counts")
    ranked = FT.rank_predictions(site.sepsis)
    pslice = floor_div(ntz_micros("prediction_dttm"), slice_us)
    per_slice = (ranked.groupBy("hospitalization_join_id", pslice.alias("slice"))
                 .agg(F.count(F.lit(1)).alias("_k"), F.sort_array(F.collect_list("prediction_dttm")).alias("times")))
    span = per_slice.groupBy("hospitalization_join_id").agg(F.min("slice").alias("p0"), F.max("slice").alias("p1"),
                                                             F.sum("_k").alias("n_pred"))
    dense = (span.select("hospitalization_join_id", F.explode(F.sequence(F.col("p0") - 1, "p1")).alias("slice"))
             .join(per_slice, ["hospitalization_join_id", "slice"], "left"))
    w = Window.partitionBy("hospitalization_join_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = dense.select("hospitalization_join_id", "slice", F.coalesce(F.sum("_k").over(w), F.lit(0)).alias("before"),
                          F.coalesce("times", F.array().cast("array<timestamp_ntz>")).alias("times")).cache()
    span = span.cache()

    vitals = read_stream(spark, site_dir, "clif_vitals")
    ev = EV.emit_domain(vitals, EV.domain_by_name("vitals"), site.index, site.zone)
    ev = ev.filter(F.col("hospitalization_join_id").isNotNull() & F.col("code").isNotNull() & F.col("time").isNotNull())
    ev = (ev.join(span, "hospitalization_join_id")
          .withColumn("slice", F.greatest(floor_div(ntz_micros("time"), slice_us), F.col("p0") - 1))
          .filter(F.col("slice") <= F.col("p1"))
          .join(slices, ["hospitalization_join_id", "slice"]))
    t = F.col("time")
    ev = ev.withColumn("r", F.col("before") + F.size(F.filter("times", lambda x: x <= t)) + 1) \
        .filter(F.col("r") <= F.col("n_pred"))
    state = ev.groupBy("hospitalization_join_id", F.col("code").alias("feature"), "r").agg(F.count(F.lit(1)).alias("k"))
    updates = os.path.join(root, "updates")
    _run(state.writeStream.outputMode("update").foreachBatch(_batch_writer(updates)),
         os.path.join(root, "checkpoint"))
    cells = latest_per_key(spark, updates, ["hospitalization_join_id", "feature", "r"],
                           "hospitalization_join_id string, feature string, r long, k long")
    cells = cells.join(span.select("hospitalization_join_id", "n_pred"), "hospitalization_join_id")
    wr = Window.partitionBy("hospitalization_join_id", "feature").orderBy("r")
    runs = (cells.withColumn("n", F.sum("k").over(wr.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_next", F.lead("r").over(wr)))
    filled = runs.select("hospitalization_join_id", "feature", "n",
                         F.explode(F.sequence("r", F.coalesce(F.col("_next") - 1, F.col("n_pred")))).alias("rank"))
    return (filled.join(ranked.select("hospitalization_join_id", "rank", "prediction_id"),
                        ["hospitalization_join_id", "rank"])
            .select("prediction_id", "feature", F.col("n").cast("long").alias("n")))


# ------------------------------------------------------------------ score monitor

def stream_score_monitor(spark: SparkSession, site_dir: str, zone: str | None = None) -> DataFrame:
    """Daily volume, null scores, mean score and late arrivals per task and model version.

    Replayed score rows are dropped by score_id (stateful deduplication); a late
    score updates the row of its own prediction day.
    """
    site = Site(spark, site_dir)
    zone = zone or site.zone
    root = stream_root(spark, site_dir, "score_monitor")
    scores = distinct_scores(read_stream(spark, site_dir, "risk_scores"))
    late = (ntz_micros(to_site_time("scored_at", zone)) - ntz_micros("prediction_dttm")) > 24 * US_PER_HOUR
    daily = scores.groupBy("task_name", "model_version", F.to_date("prediction_dttm").alias("score_date")).agg(
        F.count(F.lit(1)).alias("n_scores"), F.count_if(F.col("y_prob").isNull()).alias("n_null"),
        F.sum("y_prob").alias("sum_y_prob"), F.count("y_prob").alias("n_y_prob"), F.count_if(late).alias("n_late"))
    updates = os.path.join(root, "updates")
    _run(daily.writeStream.outputMode("update").foreachBatch(_batch_writer(updates)),
         os.path.join(root, "checkpoint"))
    out = latest_per_key(spark, updates, ["task_name", "model_version", "score_date"],
                         "task_name string, model_version string, score_date date, n_scores long, n_null long, "
                         "sum_y_prob double, n_y_prob long, n_late long")
    return out.select("task_name", "model_version", "score_date", "n_scores", "n_null",
                      F.try_divide(F.col("sum_y_prob"), F.col("n_y_prob")).alias("mean_y_prob"), "n_late")


# ------------------------------------------------------------------ first alerts

def stream_first_alert(spark: SparkSession, site_dir: str, max_files: int | None = None) -> DataFrame:
    """Per task and stay, the first time a score reached the task's clinical threshold, kept as scores stream in.

    A score that arrives late replaces the first alert if its prediction is earlier, and a
    replayed one counts once. The state holds one row per alerting score id, to know replays,
    and one per stay. The scored stays' encounters are looked up in the stored index.
    """
    site = Site(spark, site_dir)
    root = stream_root(spark, site_dir, "first_alerts")
    scores = read_stream(spark, site_dir, "risk_scores", max_files)
    alerts = distinct_scores(scores.filter(~F.isnan("y_prob") & (F.col("y_prob") >= threshold_of())))
    stays = attach_encounter(alerts, site.index).groupBy("task_name", F.col("hospitalization_join_id").alias("stay_id"))
    first = stays.agg(F.min(F.struct("prediction_dttm", "score_id", "y_prob")).alias("first"), F.count(F.lit(1)).alias("n_alerts"))
    updates = os.path.join(root, "updates")
    _run(first.select("task_name", "stay_id", "first.*", "n_alerts").writeStream.outputMode("update").foreachBatch(_batch_writer(updates)),
         os.path.join(root, "checkpoint"))
    found = latest_per_key(spark, updates, ["task_name", "stay_id"], "task_name string, stay_id string, prediction_dttm timestamp_ntz, "
                                                                     "score_id long, y_prob double, n_alerts long")
    return found.withColumnRenamed("prediction_dttm", "first_alert_dttm")
