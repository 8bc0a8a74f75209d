"""Encounters: hospital stays of one patient stitched together when close in time.

The encounter key, ``hospitalization_join_id``, is the hospitalization_id of the
encounter's first stay. Every event table is joined to the encounter, so sibling
stays contribute to the same predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..functions.timecols import US_PER_HOUR, instant_micros, to_site_time

#: The end of an open stay, in microseconds: after all others, and far enough from the largest number to subtract from.
NEVER = 1 << 62


def stitch_encounters(hosp: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Index (hospitalization_id, hospitalization_join_id, patient_id), one row per stay.

    Per patient, stays ordered by (admission, id) join the current encounter when
    admitted at most ``gap_hours`` after the latest discharge of the stays already
    in it (exactly the gap merges; overlaps merge). A null discharge never ends.
    Times compare as instants. Gaps-and-islands: a running max of earlier
    discharges, a running sum of new-encounter flags, the first id per island.
    """
    gap_us = int(gap_hours * US_PER_HOUR)
    order = Window.partitionBy("patient_id").orderBy("admission_dttm", "hospitalization_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_us = F.coalesce(instant_micros("discharge_dttm"), F.lit(NEVER))
    stays = (hosp.select("hospitalization_id", "patient_id", "admission_dttm", "discharge_dttm")
             .withColumn("_prev_end", F.max(end_us).over(before))
             .withColumn("_new", F.when(F.col("_prev_end").isNull()
                                        | (instant_micros("admission_dttm") - F.col("_prev_end") > gap_us), 1)
                         .otherwise(0))
             .withColumn("_block", F.sum("_new").over(upto)))
    island = Window.partitionBy("patient_id", "_block").orderBy("admission_dttm", "hospitalization_id")
    return stays.select(
        "hospitalization_id",
        F.first("hospitalization_id").over(island.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("hospitalization_join_id"),
        "patient_id",
    )


def expand_members(requested: DataFrame, index: DataFrame, id_col: str = "hospitalization_id") -> DataFrame:
    """Every member stay of the requested encounter ids.

    A requested id equal to an encounter key yields all that encounter's stays;
    any other id (unknown, or a non-first member) yields itself. Exact text match.
    """
    req = requested.select(F.col(id_col).alias("_req")).distinct()
    members = index.select(F.col("hospitalization_join_id").alias("_req"), "hospitalization_id")
    return (req.join(members, "_req", "left")
            .select(F.coalesce("hospitalization_id", "_req").alias("hospitalization_id"))
            .distinct())


def attach_encounter(rows: DataFrame, index: DataFrame, id_col: str = "hospitalization_id") -> DataFrame:
    """Add hospitalization_join_id; stays missing from the index map to themselves."""
    idx = index.select(F.col("hospitalization_id").alias("_hid"), F.col("hospitalization_join_id").alias("_jid"))
    return (rows.join(idx, rows[id_col] == idx["_hid"], "left")
            .withColumn("hospitalization_join_id", F.coalesce("_jid", F.col(id_col)))
            .drop("_hid", "_jid"))


def encounter_members(hosp: DataFrame, index: DataFrame, zone: str) -> DataFrame:
    """Per encounter: patient, and its member stays with site-time admission and age."""
    return (hosp.select("hospitalization_id", "admission_dttm", "age_at_admission")
            .join(index, "hospitalization_id")
            .groupBy("hospitalization_join_id")
            .agg(F.first("patient_id").alias("patient_id"),
                 F.collect_list(F.struct(to_site_time("admission_dttm", zone).alias("adm"),
                                         F.col("hospitalization_id").alias("hid"),
                                         F.col("age_at_admission").alias("age"))).alias("members")))


def icu_intervals(adt: DataFrame, hosp: DataFrame, index: DataFrame) -> DataFrame:
    """Merged ICU intervals per encounter as instants (icu_seq, first_in, last_out, is_planned).

    ICU rows of known stays with in < out, repeated rows once; rows whose
    intervals overlap or touch merge. is_planned is true when a row starting at the
    interval's earliest in-time is flagged planned.
    """
    rows = (adt.filter((norm("location_category") == "icu") & F.col("in_dttm").isNotNull()
                       & F.col("out_dttm").isNotNull() & (F.col("in_dttm") < F.col("out_dttm")))
            .select("hospitalization_id", "in_dttm", "out_dttm", "location_category", "is_planned")
            .distinct()
            .join(index.select("hospitalization_id", "hospitalization_join_id"), "hospitalization_id")
            .join(hosp.select("hospitalization_id"), "hospitalization_id", "left_semi")
            .withColumn("_in", instant_micros("in_dttm"))
            .withColumn("_out", instant_micros("out_dttm")))
    order = Window.partitionBy("hospitalization_join_id").orderBy("_in", "_out")
    rows = (rows.withColumn("_prev", F.max("_out").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("_in") > F.col("_prev")), 1).otherwise(0))
            .withColumn("icu_seq", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)).cast("int")))
    # min over (in, not planned): at the earliest in-time, a planned row sorts first.
    merged = rows.groupBy("hospitalization_join_id", "icu_seq").agg(
        F.min("in_dttm").alias("_first_in"),
        F.max("out_dttm").alias("_last_out"),
        F.min(F.struct(F.col("_in").alias("t"),
                       (~F.coalesce(F.col("is_planned"), F.lit(False))).alias("unplanned"))).alias("_start"),
    )
    return merged.select("hospitalization_join_id", "icu_seq", F.col("_first_in").alias("first_in"),
                         F.col("_last_out").alias("last_out"),
                         (~F.col("_start").getField("unplanned")).alias("is_planned"))


def icu_segments(intervals: DataFrame, zone: str) -> DataFrame:
    """Merged ICU intervals on the site wall clock (icu_in, icu_out)."""
    return intervals.select("hospitalization_join_id", "icu_seq", to_site_time("first_in", zone).alias("icu_in"),
                            to_site_time("last_out", zone).alias("icu_out"), "is_planned")
