"""Prediction-time grids on the site wall clock.

All arithmetic is on ``timestamp_ntz`` microseconds, so a daylight-time change
neither skips nor repeats a grid point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import (US_PER_DAY, US_PER_HOUR, ceil_div, floor_div, ntz_from_micros,
                                  ntz_micros, to_site_time)


#: So many hours, at most, are unfolded by one task on average.
HOURS_PER_TASK = 500_000


def daily_grid(icu: DataFrame, hour: int = 7) -> DataFrame:
    """One prediction at ``hour``:00 on each wall-clock day inside an ICU interval.

    Input: icu_segments (hospitalization_join_id, icu_in, icu_out). A time t is
    kept when icu_in <= t < icu_out.
    """
    off = hour * US_PER_HOUR
    first_day = ceil_div(ntz_micros("icu_in") - off, US_PER_DAY)
    last_day = floor_div(ntz_micros("icu_out") - 1 - off, US_PER_DAY)
    return (icu.select("hospitalization_join_id", first_day.alias("_d0"), last_day.alias("_d1"))
            .filter(F.col("_d0") <= F.col("_d1"))
            .select("hospitalization_join_id", F.explode(F.sequence("_d0", "_d1")).alias("_d"))
            .select("hospitalization_join_id",
                    ntz_from_micros(F.col("_d") * US_PER_DAY + off).alias("prediction_dttm"))
            .dropDuplicates(["hospitalization_join_id", "prediction_dttm"]))


def encounter_bounds(hosp: DataFrame, index: DataFrame, zone: str) -> DataFrame:
    """Site-time bounds of each encounter; end is null when any member is still open."""
    return (hosp.select("hospitalization_id", "admission_dttm", "discharge_dttm")
            .join(index.select("hospitalization_id", "hospitalization_join_id"), "hospitalization_id")
            .groupBy("hospitalization_join_id")
            .agg(F.min("admission_dttm").alias("_adm"), F.max("discharge_dttm").alias("_dis"),
                 F.count_if(F.col("discharge_dttm").isNull()).alias("_open"))
            .select("hospitalization_join_id",
                    to_site_time("_adm", zone).alias("start"),
                    F.when(F.col("_open") == 0, to_site_time("_dis", zone)).alias("end")))


def hourly_grid(bounds: DataFrame) -> DataFrame:
    """Every whole wall-clock hour t with start <= t < end of each closed encounter.

    Encounters are dealt by the hours that they have in all: their bounds are few bytes, which
    would otherwise leave all hours to one task.
    """
    h0 = ceil_div(ntz_micros("start"), US_PER_HOUR)
    h1 = floor_div(ntz_micros("end") - 1, US_PER_HOUR)
    spans = (bounds.filter(F.col("end").isNotNull())
             .select("hospitalization_join_id", h0.alias("_h0"), h1.alias("_h1"))
             .filter(F.col("_h0") <= F.col("_h1")))
    hours = spans.agg(F.sum(F.col("_h1") - F.col("_h0") + 1)).first()[0] or 0
    # with as many partitions as before, Spark would keep those of the bounds, merged into few
    n = int(bounds.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1 + hours // HOURS_PER_TASK
    return (spans.repartition(n, "hospitalization_join_id")
            .select("hospitalization_join_id", F.explode(F.sequence("_h0", "_h1")).alias("_h"))
            .select("hospitalization_join_id", ntz_from_micros(F.col("_h") * US_PER_HOUR).alias("prediction_dttm")))
