"""Counts are picked, taken over and unfolded by encounter, which are far fewer than predictions."""

import datetime as dt

from cohortspark.operators import features as FT
from cohortspark.plans.feature_jobs import ENCOUNTER, feature_shares

EVENTS = "hospitalization_join_id string, time timestamp_ntz, code string, numeric_value double"
COHORT = "task string, prediction_id string, hospitalization_join_id string, prediction_dttm timestamp_ntz, split string, label int"


def at(hour):
    return dt.datetime(2023, 3, 1, hour)


def frames(spark):
    """Made up: two stays with two predictions each."""
    events = spark.createDataFrame([("a", at(1), "VITAL//spo2", 97.0), ("b", at(1), "VITAL//spo2", 95.0)], EVENTS)
    cohort = spark.createDataFrame([("mortality", f"{e}{h}", e, at(h), "train" if e == "a" else "test", 0) for e in "ab" for h in (2, 4)], COHORT)
    return events, cohort


def test_unfolded_counts_are_not_shuffled(spark):
    plan = FT.point_in_time_counts(*frames(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate explode")[0]


def test_shares_pick_counts_by_encounter(spark):
    counts = spark.createDataFrame([("mortality", "a2", "f", 1, "a"), ("mortality", "b2", "f", 1, "b"), ("mortality", "b4", "g", 1, "b")],
                                   f"task string, prediction_id string, feature string, n long, {ENCOUNTER} string")
    having, rows = feature_shares(counts, frames(spark)[1].where("split = 'test'"), "x")
    assert {tuple(r) for r in having.collect()} == {("mortality", "f", 1), ("mortality", "g", 1)}
    assert [tuple(r) for r in rows.collect()] == [("mortality", 2)]


def test_cohorts_share_one_shuffle_of_events(spark):
    events, cohort = frames(spark)
    dealt, cmap = FT.dealt_events(events, cohort).persist(), FT.code_map(events)
    for part in (cohort, cohort.where("split = 'test'"), cohort.where("false")):
        alone, shared = (FT.point_in_time_counts(e, part, cmap) for e in (events, dealt))
        assert sorted(map(tuple, shared.collect())) == sorted(map(tuple, alone.collect()))
    dealt.unpersist()


def test_events_before_counts_repeats_and_answers_each_time_once(spark):
    events, cohort = frames(spark)
    found = FT.events_before(events.union(events), cohort.union(cohort)).collect()
    assert sorted((r[ENCOUNTER], r["prediction_dttm"].hour, r["n"]) for r in found) == [("a", 2, 2), ("a", 4, 2), ("b", 2, 2), ("b", 4, 2)]


def test_one_pass_judges_codes_for_each_task_alone(spark):
    """Made up: one code has a value in stay b only, which only one of the tasks has."""
    events = spark.createDataFrame([("a", at(1), "LAB//x//mg//bmp", None), ("b", at(1), "LAB//x//mg//bmp", 1.0), (None, at(1), "LAB//y", 1.0)], EVENTS)
    cohort = frames(spark)[1]
    both = cohort.union(cohort.where(f"{ENCOUNTER} = 'a'").selectExpr("'ltach'", *cohort.columns[1:]))
    found = {(r["task"], r["code"]): r["feature"] for r in FT.code_maps(events, both).collect()}
    assert found == {("mortality", "LAB//x//mg//bmp"): "LAB//x", ("ltach", "LAB//x//mg//bmp"): "LAB//x//mg"}


def test_events_get_their_feature_once(spark):
    plan = FT.point_in_time_counts(*frames(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("InMemoryRelation") == 1
