"""Task cohorts: prediction times with keys, labels, demographics and a split.

Label rules are stated in each function's docstring; they are named parameters
of this library, chosen where the task names alone leave them open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..functions.timecols import US_PER_HOUR, floor_div, instant_micros, ntz_micros, to_site_time
from .ranking import global_row_number

TASKS = ["mortality", "ltach", "extubation_failure", "sepsis", "icu_readmission"]
LABEL_COLUMNS = {
    "mortality": "label_mortality",
    "ltach": "label_ltach",
    "extubation_failure": "label_extubation_failure_24h",
    "sepsis": "label_sepsis_6h",
    "icu_readmission": "label_icu_readmission",
}
COHORT_COLUMNS = ["prediction_id", "hospitalization_id", "hospitalization_join_id", "prediction_dttm",
                  "LABEL", "split", "age_at_admission", "sex_category", "race_category",
                  "ethnicity_category", "window_number"]
DEMOGRAPHICS = ["sex_category", "race_category", "ethnicity_category"]


def cohort_columns(label_col: str) -> list:
    return [label_col if c == "LABEL" else c for c in COHORT_COLUMNS]


def encounter_profile(members: DataFrame, patient: DataFrame) -> DataFrame:
    """Encounter members joined to normalised patient demographics."""
    pat = patient.select("patient_id", *[norm(c).alias(c) for c in DEMOGRAPHICS])
    return members.join(pat, "patient_id", "left")


def prediction_keys(grid: DataFrame, profile: DataFrame, number_windows: bool = True) -> DataFrame:
    """Decorate (hospitalization_join_id, prediction_dttm) rows with keys and demographics.

    hospitalization_id is the member stay with the latest site-time admission at
    or before the prediction (ties: larger id), else the encounter's first stay.
    window_number ranks prediction times within the encounter from 1 (or is 1
    when ``number_windows`` is false, for once-per-encounter cohorts).
    prediction_id = join_id-hospitalization_id-patient_id-window_number.
    """
    t = F.col("prediction_dttm")
    chosen = F.array_max(F.filter("members", lambda m: m["adm"] <= t))
    first = F.filter("members", lambda m: m["hid"] == F.col("hospitalization_join_id"))[0]
    # numbered before the profile is joined, so that only ids and times are sorted
    wn = F.row_number().over(Window.partitionBy("hospitalization_join_id").orderBy("prediction_dttm")) if number_windows else F.lit(1)
    out = (grid.withColumn("window_number", wn.cast("int")).join(profile, "hospitalization_join_id")
           .withColumn("_chosen", chosen)
           .withColumn("hospitalization_id", F.coalesce(F.col("_chosen")["hid"], F.col("hospitalization_join_id")))
           .withColumn("age_at_admission", F.when(F.col("_chosen").isNotNull(), F.col("_chosen")["age"])
                       .otherwise(first["age"])))
    return out.withColumn("prediction_id", F.concat_ws("-", "hospitalization_join_id", "hospitalization_id",
                                                       "patient_id", F.col("window_number").cast("string")))


def block_split(rows: DataFrame, train_fraction: float = 0.75) -> DataFrame:
    """Encounter-level split: the first floor(fraction * n) encounters by (first prediction, id) train.

    Input rows carry hospitalization_join_id and prediction_dttm. Output one row
    per encounter: hospitalization_join_id, split, first_prediction_dttm.
    """
    firsts = rows.groupBy("hospitalization_join_id").agg(F.min("prediction_dttm").alias("first_prediction_dttm"))
    ranked = global_row_number(firsts, ["first_prediction_dttm", "hospitalization_join_id"], "_rank",
                               total_col="_n")
    return (ranked.select("hospitalization_join_id",
                    F.when(F.col("_rank") <= F.floor(F.col("_n") * F.lit(train_fraction)), "train")
                    .otherwise("test").alias("split"),
                    "first_prediction_dttm"))


def date_split(rows: DataFrame, train_end: str, test_start: str) -> DataFrame:
    """Split by the date of each encounter's first prediction; both bounds inclusive, the gap dropped."""
    d = F.to_date(F.col("first"))
    return (rows.groupBy("hospitalization_join_id").agg(F.min("prediction_dttm").alias("first"))
            .select("hospitalization_join_id",
                    F.when(d <= F.lit(train_end).cast("date"), "train")
                    .when(d >= F.lit(test_start).cast("date"), "test").alias("split"))
            .filter(F.col("split").isNotNull()))


def died_in_encounter(hosp: DataFrame, index: DataFrame) -> DataFrame:
    """label_mortality per encounter: any member discharged 'expired'."""
    return (hosp.select("hospitalization_id", "discharge_category").join(index, "hospitalization_id")
            .groupBy("hospitalization_join_id")
            .agg(F.max(F.when(norm("discharge_category") == "expired", 1).otherwise(0)).cast("int")
                 .alias("label_mortality")))


def ltach_discharge(hosp: DataFrame, index: DataFrame) -> DataFrame:
    """label_ltach per encounter: the last member's disposition is long-term acute care.

    The last member has the latest discharge (an open stay counts as latest;
    ties: larger id).
    """
    end = F.coalesce(instant_micros("discharge_dttm"), F.lit(9_223_372_036_854_775_807))
    last = (hosp.select("hospitalization_id", "discharge_dttm", "discharge_category").join(index, "hospitalization_id")
            .groupBy("hospitalization_join_id")
            .agg(F.max(F.struct(end.alias("e"), F.col("hospitalization_id").alias("h"),
                                norm("discharge_category").alias("c"))).alias("_last")))
    return last.select("hospitalization_join_id",
                       F.when(F.col("_last")["c"] == "long_term_care_hospital_(ltach)", 1).otherwise(0)
                       .cast("int").alias("label_ltach"))


def extubation_events(resp: DataFrame, hosp: DataFrame, index: DataFrame, zone: str,
                      window_hours: float = 24.0) -> DataFrame:
    """First step-down from invasive ventilation per encounter, and its failure label.

    Rows of known stays with a time and a device, ordered by (site time, device); repeated
    rows change nothing. The prediction is the first row whose device is not 'imv'
    right after an 'imv' row; the label is 1 when an 'imv' row follows within
    (t, t + window].
    """
    rows = (resp.filter(F.col("recorded_dttm").isNotNull() & F.col("device_category").isNotNull())
            .join(hosp.select("hospitalization_id"), "hospitalization_id", "left_semi")
            .join(index.select("hospitalization_id", "hospitalization_join_id"), "hospitalization_id")
            .select("hospitalization_join_id", to_site_time("recorded_dttm", zone).alias("t"),
                    norm("device_category").alias("d")))
    steps = first_step_down(rows)
    win_us = int(window_hours * US_PER_HOUR)
    imv = rows.filter(F.col("d") == "imv").select("hospitalization_join_id", F.col("t").alias("_ti"))
    tu, iu = ntz_micros("prediction_dttm"), ntz_micros("_ti")
    fails = (steps.join(imv, "hospitalization_join_id")
             .filter((iu > tu) & (iu <= tu + win_us))
             .select("hospitalization_join_id").distinct()
             .withColumn("_fail", F.lit(1)))
    return (steps.join(fails, "hospitalization_join_id", "left")
            .select("hospitalization_join_id", "prediction_dttm",
                    F.coalesce("_fail", F.lit(0)).cast("int").alias("label_extubation_failure_24h")))


def first_step_down(rows: DataFrame) -> DataFrame:
    """First time per encounter a non-'imv' row directly follows an 'imv' row in (t, d) order.

    That is the first non-'imv' row after the encounter's first 'imv' row, since all rows
    between them are 'imv'. So two minima per encounter do, and no rows are sorted.
    """
    first = (rows.filter(F.col("d") == "imv").groupBy("hospitalization_join_id")
             .agg(F.min(F.struct("t", "d")).alias("_first")))
    return (rows.filter(F.col("d") != "imv").join(first, "hospitalization_join_id")
            .filter(F.struct("t", "d") > F.col("_first"))
            .groupBy("hospitalization_join_id").agg(F.min("t").alias("prediction_dttm")))


def antibiotic_onset(meds_int: DataFrame, hosp: DataFrame, index: DataFrame, zone: str) -> DataFrame:
    """First antibiotic actually given per encounter: onset_dttm and onset_drug."""
    rows = (meds_int.filter((norm("med_group") == "antibiotic") & (norm("mar_action_name") == "given")
                            & F.col("admin_dttm").isNotNull())
            .join(hosp.select("hospitalization_id"), "hospitalization_id", "left_semi")
            .join(index.select("hospitalization_id", "hospitalization_join_id"), "hospitalization_id"))
    first = rows.groupBy("hospitalization_join_id").agg(
        F.min(F.struct(to_site_time("admin_dttm", zone).alias("t"), norm("med_category").alias("drug"))).alias("_f"))
    return first.select("hospitalization_join_id", F.col("_f")["t"].alias("onset_dttm"),
                        F.col("_f")["drug"].alias("onset_drug"))


def sepsis_rows(keyed_hourly: DataFrame, onset: DataFrame, horizon_hours: float = 6.0) -> DataFrame:
    """Hourly rows before onset, labelled 1 when onset is in (t, t + horizon]."""
    h = int(horizon_hours * US_PER_HOUR)
    on = ntz_micros("onset_dttm")
    t = ntz_micros("prediction_dttm")
    return (keyed_hourly.join(onset.select("hospitalization_join_id", "onset_dttm"), "hospitalization_join_id", "left")
            .filter(F.col("onset_dttm").isNull() | (F.col("prediction_dttm") < F.col("onset_dttm")))
            .withColumn("label_sepsis_6h", F.when(F.col("onset_dttm").isNotNull() & (on > t) & (on <= t + h), 1)
                        .otherwise(0).cast("int"))
            .drop("onset_dttm"))


def readmission_rows(icu: DataFrame) -> DataFrame:
    """First ICU exit per encounter, labelled by a later unplanned ICU interval."""
    return (icu.groupBy("hospitalization_join_id")
            .agg(F.min(F.when(F.col("icu_seq") == 1, F.col("icu_out"))).alias("prediction_dttm"),
                 F.max(F.when((F.col("icu_seq") > 1) & ~F.col("is_planned"), 1).otherwise(0)).cast("int")
                 .alias("label_icu_readmission"))
            .filter(F.col("prediction_dttm").isNotNull()))


def union_tasks(cohorts: dict) -> DataFrame:
    """Stack task cohorts with a task column and the label column renamed label."""
    parts = []
    for task, df in cohorts.items():
        lc = LABEL_COLUMNS[task]
        parts.append(df.select(F.lit(task).alias("task"), "prediction_id", "hospitalization_id",
                               "hospitalization_join_id", "prediction_dttm",
                               F.coalesce(F.col(lc), F.lit(0)).cast("int").alias("label"), "split",
                               "window_number", "age_at_admission", *DEMOGRAPHICS))
    return reduce(DataFrame.unionByName, parts)
