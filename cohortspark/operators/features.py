"""Point-in-time features: how many events of each feature an encounter had
strictly before each prediction time.

The count is a range join (event.time < prediction.time within an encounter).
Written as a plain join it pairs every event with every prediction of its
encounter, which is quadratic for long stays on an hourly grid. Here it is a
sweep built from ordinary DataFrame operators:

1. predictions are ranked 1..N within their encounter by (time, prediction_id);
2. each event gets the rank of the first prediction that can see it,
   r = 1 + #predictions with time <= event.time, found through a per-hour slice
   table (predictions before the slice, and the few inside it), so no
   encounter-wide sort of events is needed and a hot encounter spreads over its
   hours;
3. events are counted by (encounter, feature, r), first within each hour, where they
   already lie together, then within each encounter;
4. a running sum over r gives the cumulative count, which holds for all predictions up to
   the next r: that part of the encounter's list of prediction ids is unfolded.

Work is one pass over the events plus the size of the output. Only events and counts by
hour are shuffled, never the unfolded rows, which are many times as many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import feature_of
from ..functions.timecols import US_PER_HOUR, floor_div, ntz_micros
from ..session import broadcast_if_small
from .ranking import grouped_running_sums

CODE_MAP_BROADCAST_ROWS = 2_000_000


def code_map(events: DataFrame) -> DataFrame:
    """(code, is_numeric, feature): numeric when any event of the code has a value."""
    return (events.filter(F.col("code").isNotNull()).groupBy("code")
            .agg(F.bool_or(F.col("numeric_value").isNotNull()).alias("is_numeric"))
            .select("code", "is_numeric", feature_of("code", "is_numeric").alias("feature")))


def code_maps(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(task, code, feature): the code map of each task, judged over the events of its encounters, in one pass."""
    enc = "hospitalization_join_id"
    tasks = broadcast_if_small(cohorts.groupBy(enc).agg(F.array_sort(F.collect_set("task")).alias("tasks")))
    judged = (events.filter(F.col("code").isNotNull()).join(tasks, enc).groupBy("code", "tasks")
              .agg(F.bool_or(F.col("numeric_value").isNotNull()).alias("is_numeric")))
    return (judged.select(F.explode("tasks").alias("task"), "code", "is_numeric").groupBy("task", "code")
            .agg(F.bool_or("is_numeric").alias("is_numeric")).select("task", "code", feature_of("code", "is_numeric").alias("feature")))


def build_vocab(cmap: DataFrame) -> DataFrame:
    """Distinct features in binary order, numbered from 0.

    The feature set is small (bounded by the distinct codes), so one ordered
    window over it is cheap.
    """
    feats = cmap.select("feature").distinct()
    return feats.select("feature", (F.row_number().over(Window.orderBy("feature")) - 1).cast("int").alias("idx"))


def map_features(events: DataFrame, cmap: DataFrame) -> DataFrame:
    """Replace each event's code with its feature (code map broadcast after a size check)."""
    m = broadcast_if_small(cmap.select("code", "feature"), CODE_MAP_BROADCAST_ROWS)
    return events.join(m, "code")


def usable_predictions(cohort: DataFrame) -> DataFrame:
    """(hospitalization_join_id, prediction_id, prediction_dttm) of the rows that have all three."""
    keys = ["hospitalization_join_id", "prediction_id", "prediction_dttm"]
    return cohort.select(keys).dropna(subset=keys)


def rank_predictions(cohort: DataFrame) -> DataFrame:
    """(hospitalization_join_id, prediction_id, prediction_dttm, rank, n_pred) with usable keys."""
    p = usable_predictions(cohort)
    w = Window.partitionBy("hospitalization_join_id").orderBy("prediction_dttm", "prediction_id")
    return (p.withColumn("rank", F.row_number().over(w))
            .withColumn("n_pred", F.count(F.lit(1)).over(Window.partitionBy("hospitalization_join_id"))))


def with_slices(events: DataFrame, cohort: DataFrame, slice_us: int = US_PER_HOUR) -> DataFrame:
    """(hospitalization_join_id, time, code, slice) of the events that can count.

    Events before every prediction of the cohort share the slice before the first one, so a
    stray early event cannot widen the slice table beyond the cohort's time span.
    """
    first = usable_predictions(cohort).agg(F.min(floor_div(ntz_micros("prediction_dttm"), slice_us))).first()[0]
    before = (first if first is not None else 0) - 1
    return (events.dropna(subset=["hospitalization_join_id", "time", "code"])
            .select("hospitalization_join_id", "time", "code", F.greatest(floor_div(ntz_micros("time"), slice_us), F.lit(before)).alias("slice")))


def dealt_events(events: DataFrame, cohorts: DataFrame, slice_us: int = US_PER_HOUR) -> DataFrame:
    """Events as ``with_slices`` gives them for all cohorts, dealt and sorted by encounter and slice.

    Kept in this form, they are shuffled once for the counts of any number of these cohorts.
    """
    keys = ["hospitalization_join_id", "slice"]
    # a larger store has more files, so that what one task sorts doesn't grow with it
    n = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), len(events.inputFiles()))
    return with_slices(events, cohorts, slice_us).repartition(n, *keys).sortWithinPartitions(*keys)


def first_slices(events: DataFrame) -> DataFrame:
    """(hospitalization_join_id, _ev0): the slice of each encounter's first event."""
    return events.groupBy("hospitalization_join_id").agg(F.min("slice").alias("_ev0"))


def slice_table(predictions: DataFrame, starts: DataFrame, slice_us: int = US_PER_HOUR) -> DataFrame:
    """Dense per-encounter slices from the first event or prediction slice to the last prediction slice.

    ``starts`` are the first events' slices, as ``first_slices`` gives them. Each slice row carries ``before`` (predictions in earlier slices) and the
    sorted prediction times inside it. Events in slices after the last
    prediction can never count and find no slice row.
    """
    pslice = floor_div(ntz_micros("prediction_dttm"), slice_us)
    per_slice = (predictions.groupBy("hospitalization_join_id", pslice.alias("slice"))
                 .agg(F.count(F.lit(1)).alias("_k"), F.sort_array(F.collect_list("prediction_dttm")).alias("times")))
    span = (per_slice.groupBy("hospitalization_join_id").agg(F.min("slice").alias("_p0"), F.max("slice").alias("_p1"))
            .join(starts, "hospitalization_join_id", "left")
            .select("hospitalization_join_id",
                    F.explode(F.sequence(F.least(F.coalesce("_ev0", "_p0"), "_p0"), "_p1")).alias("slice")))
    dense = span.join(per_slice, ["hospitalization_join_id", "slice"], "left")
    w = (Window.partitionBy("hospitalization_join_id").orderBy("slice")
         .rowsBetween(Window.unboundedPreceding, -1))
    return dense.select("hospitalization_join_id", "slice",
                        F.coalesce(F.sum("_k").over(w), F.lit(0)).alias("before"),
                        F.coalesce("times", F.array().cast("array<timestamp_ntz>")).alias("times"))


def first_visible_rank(events: DataFrame, slices: DataFrame) -> DataFrame:
    """Events with r = rank of the first prediction strictly after the event time."""
    j = events.join(slices, ["hospitalization_join_id", "slice"])
    t, k = F.col("time"), F.size("times")
    # predictions on the hour precede all of its events, so that few events are compared with each time
    inside = F.when(k == 0, 0).when(F.get("times", k - 1) <= t, k).otherwise(F.size(F.filter("times", lambda x: x <= t)))
    return j.withColumn("r", F.col("before") + inside + 1)


def point_in_time_counts(events: DataFrame, cohort: DataFrame, cmap: DataFrame | None = None,
                         slice_us: int = US_PER_HOUR, keep: tuple = (), starts: DataFrame | None = None) -> DataFrame:
    """(prediction_id, feature, n): events of the prediction's encounter strictly before it.

    Events need a non-null encounter, code and time. Repeated events count each
    time; lookback is unbounded; zeros are never emitted. ``cmap`` defaults to
    the code map of the given events. ``keep`` may name hospitalization_join_id as a further column.
    Events that have their slice already, as ``dealt_events`` gives them, need a ``cmap``; their
    ``first_slices`` can be given as ``starts`` if they are known.
    """
    enc = "hospitalization_join_id"
    cmap = code_map(events.dropna(subset=[enc, "time", "code"])) if cmap is None else cmap
    predictions = usable_predictions(cohort)
    ev = events if "slice" in events.columns else with_slices(events, cohort, slice_us)
    slices = slice_table(predictions, first_slices(ev) if starts is None else starts, slice_us)
    # only events that some prediction can see get their feature
    by_hour = map_features(first_visible_rank(ev, slices), cmap).groupBy(enc, "slice", "feature", "r").agg(F.count(F.lit(1)).alias("k"))
    cells = by_hour.repartition(enc).groupBy(enc, "feature", "r").agg(F.sum("k").alias("k"))
    w = Window.partitionBy(enc, "feature").orderBy("r")
    runs = (cells.withColumn("n", F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_next", F.lead("r").over(w)))
    ids = predictions.groupBy(enc).agg(F.sort_array(F.collect_list(F.struct("prediction_dttm", "prediction_id")))["prediction_id"].alias("_ids"))
    # events after the last prediction have a rank beyond the list, which unfolds to nothing
    seen_by = F.slice("_ids", F.col("r").cast("int"), (F.coalesce("_next", F.greatest(F.size("_ids") + 1, "r")) - F.col("r")).cast("int"))
    return (runs.join(ids.hint("merge"), enc)
            .select(F.explode(seen_by).alias("prediction_id"), "feature", F.col("n").cast("long").alias("n"), *keep))


def point_in_time_counts_join(events: DataFrame, cohort: DataFrame, cmap: DataFrame | None = None) -> DataFrame:
    """The same counts as a plain range join; fine for one-row-per-encounter cohorts and as a check."""
    ev = events.filter(F.col("hospitalization_join_id").isNotNull() & F.col("code").isNotNull()
                       & F.col("time").isNotNull())
    cmap = code_map(ev) if cmap is None else cmap
    ev = map_features(ev.select("hospitalization_join_id", "time", "code"), cmap)
    p = cohort.select("prediction_id", "hospitalization_join_id", "prediction_dttm")
    return (ev.join(p, "hospitalization_join_id").filter(F.col("time") < F.col("prediction_dttm"))
            .groupBy("prediction_id", "feature").agg(F.count(F.lit(1)).alias("n")))


def events_before(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """(hospitalization_join_id, prediction_dttm, n): events of the encounter strictly before each prediction time.

    Running sums over the distinct times of events and predictions. This shares nothing with
    the sweep above, so it can check its counts.
    """
    happened = (events.filter(F.col("code").isNotNull() & F.col("time").isNotNull() & F.col("hospitalization_join_id").isNotNull())
                .select("hospitalization_join_id", "time", F.lit(1).cast("long").alias("n"), F.lit(False).alias("asked")))
    asked = predictions.select("hospitalization_join_id", F.col("prediction_dttm").alias("time"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    times = (happened.unionByName(asked)
             .groupBy("hospitalization_join_id", "time").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")))
    return (grouped_running_sums(times, ["hospitalization_join_id"], ["time"], ["n"]).where("asked")
            .select("hospitalization_join_id", F.col("time").alias("prediction_dttm"), (F.col("n_cum") - F.col("n")).alias("n")))


def align_vocab(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(prediction_id, idx, n, width): counts at the vocabulary's positions; unknown features drop."""
    width = vocab.count()
    v = broadcast_if_small(vocab.select("feature", "idx"))
    return counts.join(v, "feature").select("prediction_id", F.col("idx").cast("int").alias("idx"), "n",
                                             F.lit(width).cast("int").alias("width"))


def feature_vectors(cohort: DataFrame, counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per prediction: width and a sparse map idx -> n (empty without earlier events)."""
    v = broadcast_if_small(vocab.select("feature", "idx"))
    width = vocab.count()
    cells = (counts.join(v, "feature")
             .groupBy("prediction_id")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.col("idx").cast("int"), F.col("n").cast("long"))))
                  .alias("_cells")))
    empty = F.create_map().cast("map<int,bigint>")
    return (cohort.select("prediction_id").join(cells, "prediction_id", "left")
            .select("prediction_id", F.lit(width).cast("int").alias("width"),
                    F.coalesce("_cells", empty).alias("cells")))
