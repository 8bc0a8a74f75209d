"""What becomes of every raw clinical row: which predictions it counts for, or where it is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import to_site_time
from .events import Domain, has_event


def stay_horizons(hosp: DataFrame, index: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(stay, horizons): for each known stay, the last prediction and the split of its encounter by task.

    A row counts for some prediction exactly if it is older than the last one, so one row a
    stay is all that the large tables have to meet.
    """
    last = (cohorts.groupBy("hospitalization_join_id", "task")
            .agg(F.struct(F.max("prediction_dttm").alias("last"), F.min("split").alias("split")).alias("horizon"))
            .groupBy("hospitalization_join_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("task", "horizon"))).alias("horizons")))
    known = hosp.where("hospitalization_id is not null").select("hospitalization_id").distinct()
    return (known.join(index.select("hospitalization_id", "hospitalization_join_id"), "hospitalization_id", "left")
            .join(last, "hospitalization_join_id", "left")
            .select(F.col("hospitalization_id").alias("stay"), "horizons"))


def row_fates(raw: DataFrame, domain: Domain, horizons: DataFrame, tasks: list[str], zone: str) -> DataFrame:
    """(task, source_table, fate, n_rows) over all rows of one raw table, repeats counted.

    The first fate that applies: unknown_stay, no_time, not_extracted (nothing in the row
    becomes an event), outside_cohort (no prediction of the task for its encounter),
    too_late (not before any of them), else the split that it counts for.
    """
    rows = raw.select("hospitalization_id", to_site_time(domain.time_col, zone).alias("time"), has_event(domain).alias("has_event"))
    met = rows.join(horizons, rows["hospitalization_id"] == horizons["stay"], "left")
    lost = (F.when(F.col("stay").isNull(), "unknown_stay").when(F.col("time").isNull(), "no_time")
            .when(~F.col("has_event"), "not_extracted"))

    def fate(task):
        horizon = F.col("horizons")[task]
        return F.coalesce(lost, F.when(horizon.isNull(), "outside_cohort").when(F.col("time") < horizon["last"], horizon["split"])
                          .otherwise("too_late"))

    # Rows are counted by the fates that they have in all tasks together, then told apart by task
    together = met.groupBy(*[fate(t).alias(t) for t in tasks]).agg(F.count(F.lit(1)).alias("k"))
    apart = together.select("k", F.explode(F.array(*[F.struct(F.lit(t).alias("task"), F.col(t).alias("fate")) for t in tasks])).alias("e"))
    return (apart.groupBy("e.task", "e.fate").agg(F.sum("k").cast("long").alias("n_rows"))
            .select("task", F.lit(domain.table).alias("source_table"), "fate", "n_rows"))
