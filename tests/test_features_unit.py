"""Point-in-time counting, vocabulary alignment and encounter expansion on small built frames."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortspark.operators import encounters as E
from cohortspark.operators import features as FT

EV_SCHEMA = "hospitalization_join_id string, time timestamp_ntz, code string, numeric_value double"
CO_SCHEMA = "prediction_id string, hospitalization_join_id string, prediction_dttm timestamp_ntz, split string, label int"


def T(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def events(spark):
    """Made up: one stay with two predictions in between its events, one whose only event comes too late."""
    return spark.createDataFrame([
        ("stay-1", T("2022-05-10 01:15"), "VITAL//spo2", 97.0),
        ("stay-1", T("2022-05-10 13:40"), "LAB//sodium//mmol/l//bmp", 139.0),
        ("stay-1", T("2022-05-10 18:05"), "LAB//sodium//meq/l//bmp", None),
        ("stay-1", T("2022-05-11 02:30"), "MED_INT//heparin//units//given", None),
        ("stay-1", T("2022-05-11 09:00"), "LAB//sodium//mmol/l//bmp", 141.0),
        ("stay-2", T("2022-08-02 12:00"), "VITAL//spo2", 93.0),
    ], EV_SCHEMA)


@pytest.fixture
def cohort(spark):
    return spark.createDataFrame([
        ("day-1", "stay-1", T("2022-05-10 14:00"), "train", 0),
        ("day-2", "stay-1", T("2022-05-11 07:00"), "train", 0),
        ("early", "stay-2", T("2022-08-02 07:00"), "test", 1),
    ], CO_SCHEMA)


def cells(df):
    return sorted((r["prediction_id"], r["feature"], r["n"]) for r in df.collect())


# A code without any value keeps three levels, so the unit of sodium matters here.
COUNTED = [("day-1", "LAB//sodium", 1), ("day-1", "VITAL//spo2", 1), ("day-2", "LAB//sodium", 1),
           ("day-2", "LAB//sodium//meq/l", 1), ("day-2", "MED_INT//heparin//units", 1), ("day-2", "VITAL//spo2", 1)]


def test_only_earlier_events_count(events, cohort):
    assert cells(FT.point_in_time_counts(events, cohort)) == COUNTED


def test_vectors_follow_the_supplied_columns(spark, events, cohort):
    """Columns in any order, one of them never seen; features outside them are dropped."""
    columns = ["VITAL//spo2", "RESP//peep_set", "LAB//sodium"]
    vocab = spark.createDataFrame(list(zip(columns, range(3))), "feature string, idx int")
    counts = FT.point_in_time_counts(events, cohort)
    placed = [(p, columns.index(f), n, 3) for p, f, n in COUNTED if f in columns]
    assert sorted(map(tuple, FT.align_vocab(counts, vocab).select("prediction_id", "idx", "n", "width").collect())) == sorted(placed)
    vectors = {r["prediction_id"]: (r["width"], r["cells"]) for r in FT.feature_vectors(cohort, counts, vocab).collect()}
    assert vectors == {"day-1": (3, {0: 1, 2: 1}), "day-2": (3, {0: 1, 2: 1}), "early": (3, {})}
    none = FT.feature_vectors(cohort, counts, vocab.where("false")).collect()
    assert {(r["width"], len(r["cells"])) for r in none} == {(0, 0)}


def test_ties_same_time_predictions_and_nulls(spark):
    ev = spark.createDataFrame([
        ("A", T("2020-01-01 06:00"), "VITAL//hr", 1.0),
        ("A", T("2020-01-01 06:00"), "VITAL//hr", 1.0),   # repeated row counts twice
        ("A", T("2020-01-01 08:00"), "VITAL//hr", None),  # exactly at a prediction time: not counted there
        ("A", None, "VITAL//hr", 1.0),                     # null time never counts
        (None, T("2020-01-01 01:00"), "VITAL//hr", 1.0),   # null encounter never counts
        ("A", T("2020-01-01 01:00"), None, 1.0),           # null code never counts
        ("A", T("2019-12-01 01:00"), "VITAL//sbp", 120.0),  # long before: unbounded lookback
    ], EV_SCHEMA)
    co = spark.createDataFrame([
        ("p1", "A", T("2020-01-01 08:00"), "train", 0),
        ("p2", "A", T("2020-01-01 08:00"), "train", 0),   # same time as p1: same counts
        ("p3", "A", T("2020-01-01 09:00"), "train", 0),
        ("p0", "A", T("2019-11-01 00:00"), "train", 0),   # before every event: no rows
    ], CO_SCHEMA)
    got = cells(FT.point_in_time_counts(ev, co))
    assert got == [("p1", "VITAL//hr", 2), ("p1", "VITAL//sbp", 1), ("p2", "VITAL//hr", 2), ("p2", "VITAL//sbp", 1),
                   ("p3", "VITAL//hr", 3), ("p3", "VITAL//sbp", 1)]


def test_requested_encounters_bring_all_their_stays(spark):
    index = spark.createDataFrame([("s10", "s10", "ann"), ("s11", "s10", "ann"), ("s12", "s10", "ann"), ("s20", "s20", "ben")],
                                  "hospitalization_id string, hospitalization_join_id string, patient_id string")
    wanted = lambda *ids: {r[0] for r in E.expand_members(spark.createDataFrame([(i,) for i in ids], "hospitalization_id string"), index).collect()}
    assert wanted("s10") == {"s10", "s11", "s12"}
    assert wanted("s20", "elsewhere") == {"s20", "elsewhere"}


def test_stays_before_1970_are_stitched(spark):
    """Made up: an open stay, then one that was admitted while it lasted, both long ago."""
    rows = [("s1", "ann", T("1961-03-01 10:00"), None), ("s2", "ann", T("1961-04-01 10:00"), T("1961-04-03 10:00")),
            ("s3", "ben", T("1961-03-01 10:00"), T("1961-03-02 10:00")), ("s4", "ben", T("1961-03-02 16:00"), None),
            ("s5", "cat", T("1961-03-01 10:00"), T("1961-03-02 10:00")), ("s6", "cat", T("1961-03-02 16:01"), None)]
    hosp = spark.createDataFrame(rows, "hospitalization_id string, patient_id string, admission_dttm timestamp, discharge_dttm timestamp")
    got = {r["hospitalization_id"]: r["hospitalization_join_id"] for r in E.stitch_encounters(hosp).collect()}
    assert got == {"s1": "s1", "s2": "s1", "s3": "s3", "s4": "s3", "s5": "s5", "s6": "s6"}


times = st.integers(min_value=0, max_value=72).map(lambda h: dt.datetime(2020, 1, 1) + dt.timedelta(minutes=30 * h))


@settings(max_examples=15, deadline=None)
@given(ev=st.lists(st.tuples(st.sampled_from(["A", "B"]), times, st.sampled_from(["X//a//u", "X//b", "Y//c//d//e"]),
                             st.sampled_from([None, 1.0])), max_size=25),
       pr=st.lists(st.tuples(st.sampled_from(["A", "B"]), times), min_size=1, max_size=8))
def test_sweep_equals_plain_join(spark, ev, pr):
    events = spark.createDataFrame(ev, EV_SCHEMA)
    cohort = spark.createDataFrame([(f"p{i}", j, t, "train", 0) for i, (j, t) in enumerate(pr)], CO_SCHEMA)
    assert cells(FT.point_in_time_counts(events, cohort)) == cells(FT.point_in_time_counts_join(events, cohort))


def test_domain_settings_select_concepts():
    from cohortspark.operators.events import domains_from_settings
    ds = domains_from_settings({"vitals": {}, "assessments": {"categories": ["RASS", "gcs_total"]}})
    assert [d.name for d in ds] == ["vitals", "assessments"]
    assert ds[0].categories is None and ds[1].categories == ["rass", "gcs_total"]


def test_counts_never_fall_and_ignore_partitioning(spark, sf001):
    from pyspark.sql import Window

    from cohortspark.plans import event_jobs
    from cohortspark.plans.context import Site
    site = Site(spark, sf001)
    ev = event_jobs.event_store(site)
    co = site.mortality
    a = FT.point_in_time_counts(ev, co)
    b = FT.point_in_time_counts(ev.repartition(3), co.repartition(5), slice_us=6 * 3_600_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    w = Window.partitionBy("hospitalization_join_id", "feature").orderBy("prediction_dttm", "prediction_id")
    falls = (a.join(co.select("prediction_id", "hospitalization_join_id", "prediction_dttm"), "prediction_id")
             .withColumn("_prev", F.lag("n").over(w)).filter(F.col("n") < F.col("_prev")))
    assert falls.count() == 0


def test_later_events_do_not_change_earlier_counts(spark):
    cmap = spark.createDataFrame([("VITAL//hr", True, "VITAL//hr")], "code string, is_numeric boolean, feature string")
    co = spark.createDataFrame([("p1", "A", T("2020-01-02 00:00"), "train", 0)], CO_SCHEMA)
    base = [("A", T("2020-01-01 00:00"), "VITAL//hr", 1.0)]
    later = base + [("A", T("2020-01-03 00:00"), "VITAL//hr", 1.0)]
    a = cells(FT.point_in_time_counts(spark.createDataFrame(base, EV_SCHEMA), co, cmap))
    b = cells(FT.point_in_time_counts(spark.createDataFrame(later, EV_SCHEMA), co, cmap))
    assert a == b == [("p1", "VITAL//hr", 1)]


def test_count_plan_stays_in_the_jvm(spark, sf001):
    import contextlib
    import io

    from cohortspark.plans import feature_jobs
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        feature_jobs.hourly_point_in_time_counts(spark, sf001).explain("formatted")
    plan = buf.getvalue()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_events_at_the_prediction_time_are_not_before_it(spark):
    events = spark.createDataFrame([("s", T(t), "VITAL//map", 1.0) for t in ("2024-01-01 06:00", "2024-01-01 07:00", "2024-01-01 07:00", "2024-01-02 01:00")]
                                   + [("s", None, "VITAL//map", 1.0), ("other", T("2024-01-01 05:00"), "VITAL//map", 1.0)], EV_SCHEMA)
    asked = spark.createDataFrame([(str(k), e, T(t), "train", 0) for k, (e, t) in enumerate(
        [("s", "2024-01-01 07:00"), ("s", "2024-01-01 07:00"), ("s", "2024-01-02 07:00"), ("none", "2024-01-01 07:00")])], CO_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in FT.events_before(events, asked).collect()}
    assert got == {("s", T("2024-01-01 07:00")): 1, ("s", T("2024-01-02 07:00")): 4, ("none", T("2024-01-01 07:00")): 0}


def test_leakage_audit_and_matrix_stats(spark, sf001):
    from cohortspark.plans import feature_jobs
    audit = feature_jobs.leakage_audit(spark, sf001).collect()
    assert len(audit) == 5 and all(r["n_mismatch"] == 0 for r in audit)
    stats = {r["task"]: r for r in feature_jobs.matrix_stats(spark, sf001).collect()}
    counts = feature_jobs.featurize_counts(spark, sf001).groupBy("task").count().collect()
    for r in counts:
        assert stats[r["task"]]["n_stored"] <= r["count"]
    assert len({r["n_cols"] for r in stats.values()}) == 1
