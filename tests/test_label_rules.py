"""Label rules and event codes on made-up rows, with the expected results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import cohorts as C
from cohortspark.operators import events as EV
from cohortspark.operators.row_fates import row_fates, stay_horizons

UTC = "UTC"


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def stays(spark):
    """Encounter A has two stays, B, C and D one each."""
    rows = [("a1", "ann", "2024-01-01 00:00", "2024-01-04 00:00", "Home"), ("a2", "ann", "2024-01-04 02:00", "2024-01-09 00:00", " EXPIRED"),
            ("b1", "ben", "2024-02-01 00:00", "2024-02-05 00:00", "Long Term Care Hospital (LTACH)"),
            ("c1", "cat", "2024-03-01 00:00", None, None), ("d1", "dan", "2024-04-01 00:00", "2024-04-02 00:00", "Home")]
    hosp = spark.createDataFrame([(h, p, at(a), at(d) if d else None, c) for h, p, a, d, c in rows],
                                 "hospitalization_id string, patient_id string, admission_dttm timestamp, discharge_dttm timestamp, discharge_category string")
    index = spark.createDataFrame([("a1", "a1", "ann"), ("a2", "a1", "ann"), ("b1", "b1", "ben"), ("c1", "c1", "cat"), ("d1", "d1", "dan")],
                                  "hospitalization_id string, hospitalization_join_id string, patient_id string")
    return hosp, index


def labels(df, column):
    return {r["hospitalization_join_id"]: r[column] for r in df.collect()}


def test_death_and_long_term_care_by_encounter(stays):
    assert labels(C.died_in_encounter(*stays), "label_mortality") == {"a1": 1, "b1": 0, "c1": 0, "d1": 0}
    assert labels(C.ltach_discharge(*stays), "label_ltach") == {"a1": 0, "b1": 1, "c1": 0, "d1": 0}


def test_extubation_fails_if_ventilation_returns_within_a_day(spark, stays):
    rows = [("a1", "2024-01-01 08:00", "IMV"), ("a1", "2024-01-01 20:00", "Nasal Cannula"), ("a2", "2024-01-02 20:00", "IMV"),  # exactly 24 hours
            ("b1", "2024-02-01 08:00", " imv"), ("b1", "2024-02-02 08:00", "Room Air"), ("b1", "2024-02-03 08:01", "IMV"),  # a minute too late
            ("c1", "2024-03-01 08:00", "CPAP"), ("c1", "2024-03-01 09:00", "IMV"),  # never steps down
            ("elsewhere", "2024-03-01 08:00", "IMV"), ("elsewhere", "2024-03-01 09:00", "CPAP")]
    resp = spark.createDataFrame([(h, at(t), d) for h, t, d in rows], "hospitalization_id string, recorded_dttm timestamp, device_category string")
    got = {r["hospitalization_join_id"]: (r["prediction_dttm"], r["label_extubation_failure_24h"]) for r in C.extubation_events(resp, *stays, UTC).collect()}
    assert got == {"a1": (at("2024-01-01 20:00"), 1), "b1": (at("2024-02-02 08:00"), 0)}


def test_sepsis_rows_end_at_the_first_given_antibiotic(spark, stays):
    given = [("a1", "2024-01-01 09:00", "antibiotic", "Held", "cefepime"), ("a1", "2024-01-01 12:00", "Antibiotic", "given", "Cefepime"),
             ("a2", "2024-01-05 12:00", "antibiotic", "given", "meropenem"), ("b1", "2024-02-01 01:00", "sedation", "given", "propofol")]
    meds = spark.createDataFrame([(h, at(t), g, a, c) for h, t, g, a, c in given],
                                 "hospitalization_id string, admin_dttm timestamp, med_group string, mar_action_name string, med_category string")
    onset = C.antibiotic_onset(meds, *stays, UTC)
    assert [tuple(r) for r in onset.collect()] == [("a1", at("2024-01-01 12:00"), "cefepime")]
    hours = spark.createDataFrame([(e, at(f"2024-01-01 {h:02}:00")) for e in ("a1", "b1") for h in (5, 6, 11, 12, 13)],
                                  "hospitalization_join_id string, prediction_dttm timestamp_ntz")
    got = {(r["hospitalization_join_id"], r["prediction_dttm"].hour): r["label_sepsis_6h"] for r in C.sepsis_rows(hours, onset).collect()}
    assert got == {("a1", 5): 0, ("a1", 6): 1, ("a1", 11): 1} | {("b1", h): 0 for h in (5, 6, 11, 12, 13)}


def test_only_unplanned_returns_to_intensive_care_count(spark):
    rows = [("a1", 1, "2024-01-02 10:00", False), ("a1", 2, "2024-01-05 10:00", False), ("b1", 1, "2024-02-02 10:00", False),
            ("b1", 2, "2024-02-04 10:00", True), ("c1", 1, "2024-03-02 10:00", True)]
    icu = spark.createDataFrame([(e, k, at(out), p) for e, k, out, p in rows],
                                "hospitalization_join_id string, icu_seq int, icu_out timestamp_ntz, is_planned boolean")
    got = {r["hospitalization_join_id"]: (r["prediction_dttm"], r["label_icu_readmission"]) for r in C.readmission_rows(icu).collect()}
    assert got == {"a1": (at("2024-01-02 10:00"), 1), "b1": (at("2024-02-02 10:00"), 0), "c1": (at("2024-03-02 10:00"), 0)}


def test_laboratory_and_medication_codes(spark, stays):
    labs = spark.createDataFrame([("a2", at("2024-01-05 18:00"), "BMP", " Sodium", " 139", 139.0, "mmol/L "), ("a1", at("2024-01-02 18:00"), None, "lactate", "pending", None, ""),
                                  ("a1", None, "bmp", "sodium", "140", 140.0, "mmol/L"), ("elsewhere", at("2024-01-02 18:00"), "bmp", "sodium", "140", 140.0, "mmol/L")],
                                 "hospitalization_id string, lab_result_dttm timestamp, lab_order_category string, lab_category string, lab_value string, "
                                 "lab_value_numeric double, reference_unit string")
    got = EV.emit_domain(labs, EV.domain_by_name("labs"), stays[1], "America/Chicago").orderBy("time").collect()
    assert [tuple(r) for r in got] == [("ann", at("2024-01-02 12:00"), "LAB//lactate//UNK//UNK", None, "pending", "a1", "a1"),
                                       ("ann", at("2024-01-05 12:00"), "LAB//sodium//mmol/l//bmp", 139.0, None, "a2", "a1")]
    doses = spark.createDataFrame([("b1", at("2024-02-01 06:00"), "Norepinephrine", 0.1, "mcg/kg/min", "Rate Change")],
                                  "hospitalization_id string, admin_dttm timestamp, med_category string, med_dose double, med_dose_unit string, mar_action_name string")
    got = EV.emit_domain(doses, EV.domain_by_name("meds_continuous"), stays[1], UTC).select("code", F.col("numeric_value")).first()
    assert tuple(got) == ("MED_CON//norepinephrine//mcg/kg/min//rate_change", 0.1)


def test_every_raw_row_has_one_fate(spark, stays):
    rows = [("a1", "2024-01-02 06:59", "sbp"), ("a2", "2024-01-02 07:00", "sbp"), ("a1", "2024-01-02 06:00", " "), ("a1", None, "sbp"),
            ("b1", "2024-02-01 01:00", "map"), ("b1", "2024-02-01 01:00", "map"), (None, "2024-02-01 01:00", "map"), ("elsewhere", None, "map")]
    raw = spark.createDataFrame([(h, at(t) if t else None, c, 1.0) for h, t, c in rows],
                                "hospitalization_id string, recorded_dttm timestamp, vital_category string, vital_value double")
    cohorts = spark.createDataFrame([("mortality", "a1", at("2024-01-01 07:00"), "train"), ("mortality", "a1", at("2024-01-02 07:00"), "train"),
                                     ("sepsis", "b1", at("2024-02-01 02:00"), "test")],
                                    "task string, hospitalization_join_id string, prediction_dttm timestamp_ntz, split string")
    got = row_fates(raw, EV.domain_by_name("vitals"), stay_horizons(*stays, cohorts), ["mortality", "sepsis"], UTC)
    lost = {"unknown_stay": 2, "no_time": 1, "not_extracted": 1}
    expected = {"mortality": lost | {"train": 1, "too_late": 1, "outside_cohort": 2}, "sepsis": lost | {"outside_cohort": 2, "test": 2}}
    assert {(r["task"], r["fate"]): r["n_rows"] for r in got.collect()} == {(t, f): n for t, fates in expected.items() for f, n in fates.items()}


def test_step_down_sorts_no_rows(spark):
    """Made up: stay a steps down twice, b never, c has two devices at the hour of its first ventilation."""
    rows = spark.createDataFrame([("a", 1, "cpap"), ("a", 2, "imv"), ("a", 3, "imv"), ("a", 4, "cpap"), ("a", 5, "imv"), ("a", 6, "cpap"), ("b", 1, "cpap"),
                                  ("b", 2, "imv"), ("c", 1, "cpap"), ("c", 1, "imv"), ("c", 1, "vapotherm"), ("c", 2, "cpap")], "hospitalization_join_id string, t int, d string")
    found = C.first_step_down(rows)
    assert {tuple(r) for r in found.collect()} == {("a", 4), ("c", 1)}
    assert "Window" not in found._jdf.queryExecution().analyzed().toString()
