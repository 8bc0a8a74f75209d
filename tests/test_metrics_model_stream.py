"""Metrics without a SQL reference, the boosted-tree model and the streaming jobs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import metrics as M


def _logit_fit(x, y, iters=100):
    a = b = 0.0
    for _ in range(iters):
        s = 1 / (1 + np.exp(-(a + b * x)))
        g = np.array([np.sum(y - s), np.sum((y - s) * x)])
        w = s * (1 - s)
        h = np.array([[w.sum(), (w * x).sum()], [(w * x).sum(), (w * x * x).sum()]])
        a, b = np.array([a, b]) + np.linalg.solve(h, g)
    return a, b


def test_calibration_slope_matches_newton(spark):
    rng = random.Random(3)
    rows = []
    for g in ["a", "b"]:
        for _ in range(300):
            p = rng.uniform(0.02, 0.98)
            rows.append((g, p, 1 if rng.random() < p ** 1.3 else 0))
    rows += [("one", 0.3, 0)] * 20  # one class: no fit
    df = spark.createDataFrame(rows, "g string, y_prob double, label int")
    got = {r["g"]: r for r in M.calibration_slope(df, ["g"]).collect()}
    for g in ["a", "b"]:
        sub = [(p, y) for gg, p, y in rows if gg == g]
        q = np.clip(np.array([p for p, _ in sub]), 1e-6, 1 - 1e-6)
        a, b = _logit_fit(np.log(q / (1 - q)), np.array([y for _, y in sub], dtype=float))
        assert got[g]["converged"] and math.isclose(got[g]["intercept"], a, abs_tol=1e-6)
        assert math.isclose(got[g]["slope"], b, abs_tol=1e-6)
    assert got["one"]["slope"] is None and not got["one"]["converged"]


def test_bootstrap_interval_close_to_many_replicates(spark):
    rng = np.random.default_rng(1)
    n = 400
    y = rng.integers(0, 2, n)
    p = np.round(np.clip(0.3 * y + rng.uniform(0, 0.7, n), 0, 1), 4)
    df = spark.createDataFrame([("t", 0, f"s{i}", float(p[i]), int(y[i])) for i in range(n)],
                               "task_name string, lead int, stay_id string, y_prob double, label int")
    got = M.bootstrap_auroc(df, ["task_name", "lead"], "stay_id").first()

    def auc(pp, yy):
        pos, neg = pp[yy == 1], pp[yy == 0]
        return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))

    reps = [auc(p[idx], y[idx]) for idx in (rng.integers(0, n, n) for _ in range(2000))]
    lo, hi = np.percentile(reps, [2.5, 97.5])
    assert abs(got["lower"] - lo) < 0.03 and abs(got["upper"] - hi) < 0.03 and got["n_replicates"] == 200


def test_binned_auroc_close_to_exact(spark, sf01):
    from cohortspark.plans import report_jobs as R
    exact = {r["task_name"]: r["auroc"] for r in R.auroc(spark, sf01).collect()}
    for r in R.auroc_binned(spark, sf01).collect():
        e = exact[r["task_name"]]
        assert (e is None) == (r["auroc_approx"] is None)
        if e is not None:
            assert abs(e - r["auroc_approx"]) <= 0.005


def test_binned_auroc_of_scores_that_lie_close_together(spark):
    rng = np.random.default_rng(4)
    rows = [(g, s, int(rng.random() < chance)) for g, share in (("close", 0.1), (None, 0.5))
            for s, chance in ((0.3 + 1e-9 * k, share * k / 2000) for k in rng.integers(0, 4000, 4000).tolist())]
    rows += [("tied", 0.5, k % 2) for k in range(50)] + [("one class", 0.5, 0), ("extremes", 0.0, 0), ("extremes", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, y_prob double, label int")
    exact = {r["g"]: r for r in M.auroc(df.fillna("none"), ["g"]).collect()}
    got = {r["g"] or "none": r for r in M.binned_auroc(df, ["g"]).collect()}
    assert got.keys() == exact.keys() and got["one class"]["auroc_approx"] is None
    for g in exact.keys() - {"one class"}:
        assert (got[g]["n"], got[g]["n_pos"]) == (exact[g]["n"], exact[g]["n_pos"])
        assert abs(got[g]["auroc_approx"] - exact[g]["auroc"]) <= 0.005


def test_approx_code_encounters_error(spark, sf001):
    from cohortspark.plans import event_jobs as J
    store = J.build_event_store(spark, sf001)
    exact = {r["code"]: r["n"] for r in store.groupBy("code").agg(F.countDistinct("hospitalization_join_id").alias("n")).collect()}
    for r in J.approx_code_encounters(spark, sf001).collect():
        assert abs(r["n_encounters_approx"] - exact[r["code"]]) <= max(0.05 * exact[r["code"]], 2)


def test_prior_fallback(spark, sf001):
    from cohortspark.plans import model_jobs
    out = model_jobs.prior_fallback(spark, sf001).toPandas()
    assert out.y_prob.nunique() == 1
    p = out.y_prob.iloc[0]
    assert (out.y_pred == (1 if p >= 0.5 else 0)).all()


def test_stream_append_equals_batch_and_survives_rerun(spark, sf001):
    from cohortspark.plans import event_jobs
    from cohortspark.streaming import jobs as S
    batch = event_jobs.events_vitals(spark, sf001)
    first = S.stream_event_append(spark, sf001)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    again = S.stream_event_append(spark, sf001)  # restart from the checkpoint: nothing new, nothing twice
    assert again.count() == batch.count()


def test_stream_hourly_counts_equal_batch(spark, sf001):
    from cohortspark.operators import features as FT
    from cohortspark.plans import event_jobs
    from cohortspark.plans.context import Site
    from cohortspark.streaming import jobs as S
    vit = event_jobs.events_vitals(spark, sf001)
    ref = FT.point_in_time_counts(vit, Site(spark, sf001).sepsis, FT.code_map(vit))
    got = S.stream_hourly_counts(spark, sf001)
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_stream_score_monitor_equals_batch(spark, sf001):
    from cohortspark.plans.context import Site
    from cohortspark.streaming import jobs as S
    got = {(r["task_name"], r["model_version"], r["score_date"]): r["n_scores"]
           for r in S.stream_score_monitor(spark, sf001).collect()}
    s = Site(spark, sf001).tables.risk_scores.dropDuplicates(["score_id"])
    want = {(r[0], r[1], r[2]): r[3] for r in s.groupBy("task_name", "model_version", F.to_date("prediction_dttm"))
            .count().collect()}
    assert got == want
