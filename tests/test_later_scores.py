"""Recalibrated scores and first alerts against plain Python over the same tables."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest

from cohortspark.operators.evaluation import THRESHOLDS
from cohortspark.plans import cohort_jobs, report_jobs
from cohortspark.streaming import jobs as stream_jobs

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def site(request, spark):
    folder = os.path.join(data_dir(), request.param)
    scores = pd.read_parquet(os.path.join(folder, "risk_scores.parquet")).drop_duplicates("score_id")
    index = cohort_jobs.stitch_encounters(spark, folder).toPandas().set_index("hospitalization_id")["hospitalization_join_id"]
    scores["stay_id"] = scores.hospitalization_id.map(index).fillna(scores.hospitalization_id)
    return folder, scores


def monotone_fit(x, y):
    """(scores, values) of the non-decreasing least-squares fit: neighbours that fall are pooled."""
    blocks = []
    for score, labels in pd.Series(y).groupby(np.asarray(x)):
        blocks.append([labels.sum(), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, own = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + own]
    return [s for *_, own in blocks for s in own], [total / n for total, n, own in blocks for _ in own]


def test_recalibrated_scores(spark, site):
    folder, scores = site
    rows = scores[(scores.task_name != "sepsis") & scores.y_prob.notna() & scores.label.notna()]
    want = {}
    for _, own in rows.groupby(["task_name", "model_version"]):
        first = own.groupby("stay_id").prediction_dttm.min().reset_index().sort_values(["prediction_dttm", "stay_id"]).stay_id
        fits = own.stay_id.isin(first[: int(0.75 * len(first))])
        later = own[~fits]
        if fits.any():
            want |= dict(zip(later.score_id, np.interp(later.y_prob, *monotone_fit(own[fits].y_prob, own[fits].label))))
        else:
            want |= dict.fromkeys(later.score_id)
    got = {r["score_id"]: r["y_cal"] for r in report_jobs.recalibrate_scores(spark, folder).collect()}
    assert got == pytest.approx(want, abs=1e-9) and len(got) > 100


def first_alerts(scores):
    alerts = scores[scores.y_prob >= scores.task_name.map(THRESHOLDS)].sort_values(["prediction_dttm", "score_id"])
    return {key: (own.prediction_dttm.iloc[0].to_pydatetime(), own.score_id.iloc[0], own.y_prob.iloc[0], len(own))
            for key, own in alerts.groupby(["task_name", "stay_id"])}


def as_dict(alerts):
    return {(r["task_name"], r["stay_id"]): (r["first_alert_dttm"], r["score_id"], r["y_prob"], r["n_alerts"]) for r in alerts.collect()}


def test_first_alerts(spark, site):
    folder, scores = site
    want = first_alerts(scores)
    assert as_dict(stream_jobs.stream_first_alert(spark, folder)) == want and len(want) > 20
    assert as_dict(stream_jobs.stream_first_alert(spark, folder)) == want  # a restart with nothing new


def test_a_late_score_replaces_the_first_alert(spark, tmp_path, sf001):
    """Scores land in three files, latest predictions first, and one file comes twice."""
    shutil.copy(os.path.join(sf001, "clif_hospitalization.parquet"), tmp_path)
    source = spark.read.parquet(os.path.join(sf001, "risk_scores.parquet"))
    scores = source.toPandas()
    index = cohort_jobs.stitch_encounters(spark, str(tmp_path)).toPandas().set_index("hospitalization_id")["hospitalization_join_id"]
    cuts = [str(x) for x in scores.prediction_dttm.quantile([0.66, 0.33])]
    parts = [source.where(f"prediction_dttm >= timestamp_ntz'{cuts[0]}'"),
             source.where(f"prediction_dttm < timestamp_ntz'{cuts[0]}' and prediction_dttm >= timestamp_ntz'{cuts[1]}'"),
             source.where(f"prediction_dttm < timestamp_ntz'{cuts[1]}'")]
    for k, part in enumerate([*parts, parts[1]]):
        part.write.parquet(str(tmp_path / f"risk_scores_{k}.parquet"))
        got = as_dict(stream_jobs.stream_first_alert(spark, str(tmp_path), max_files=1))
        seen = pd.concat([p.toPandas() for p in parts[: k + 1]]).drop_duplicates("score_id")
        seen["stay_id"] = seen.hospitalization_id.map(index).fillna(seen.hospitalization_id)
        assert got == first_alerts(seen), k
