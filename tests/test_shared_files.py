"""What sites share: no ids, no count from 1 to 9, and pools of written aggregates."""

import json
import os
import random

import pytest

from cohortspark.operators import metrics as M
from cohortspark.plans import pooling_jobs, report_jobs, upload_jobs
from cohortspark.sources.store import write_text


def test_shared_files_are_complete_and_safe(spark, sf01):
    got = {(r["task_name"], r["file"]): r for r in upload_jobs.check_upload(spark, sf01).collect()}
    assert {f for t, f in got if t == "mortality"} == {"table1", "codes", "discrimination", "calibration", "dca", "fairness", "leadtime"}
    assert {f for t, f in got if t == "sepsis"} == {"table1", "codes", "discrimination", "fairness"}
    leads = {}
    for r in report_jobs.evaluation_rows(spark, sf01).select("task_name", "lead").distinct().collect():
        leads.setdefault(r["task_name"], set()).add(r["lead"])
    assert all(r["n_leads"] == len(leads[t]) for (t, f), r in got.items() if f not in ("table1", "codes"))

    root, text = upload_jobs.upload_root(spark, sf01), {}
    for folder, _, files in os.walk(root):
        text |= {os.path.join(folder, f): open(os.path.join(folder, f)).read() for f in files if f.endswith(".json")}
    assert len(text) == len(got)
    shown = {r["lead"]: r for r in report_jobs.discrimination_by_lead(spark, sf01).collect() if r["task_name"] == "sepsis"}
    for row in json.loads(text[os.path.join(root, "sepsis", "discrimination.json")])["summary"]:
        assert row["suppressed"] or row["auroc"] == pytest.approx(shown[row["lead"]]["auroc"])

    # Made-up leaks: a stay's id and a small count, then a file that nobody expects.
    stay = spark.read.parquet(os.path.join(sf01, "clif_hospitalization.parquet")).first()["hospitalization_id"]
    path = os.path.join(root, "ltach", "dca.json")
    write_text(spark, path, json.dumps({"curve": [{"lead": 0, "note": stay, "n": 3}]}))
    leak = upload_jobs.inspect_upload(spark, sf01).where("task_name = 'ltach' and file = 'dca'").first()
    assert (leak["n_leads"], leak["n_ids"], leak["n_small"]) == (1, 1, 1)
    write_text(spark, os.path.join(root, "ltach", "notes.json"), "{}")
    with pytest.raises(upload_jobs.UnsafeUploadError, match="ltach/notes"):
        upload_jobs.check_upload(spark, sf01)


def test_small_cells_hide_what_they_decide(spark):
    rows = spark.createDataFrame([("a", 50, 12, 0.24), ("b", 50, 3, 0.06), ("c", 7, 0, 0.0), ("d", 50, 0, 0.0)], "k string, n long, pos long, rate double")
    got = {r["k"]: (r["n"], r["pos"], r["rate"], r["suppressed"]) for r in M.hide_small(rows, ["k"], [rows.n, rows.pos], ["n"]).collect()}
    assert got == {"a": (50, 12, 0.24, False), "b": (50, None, None, True), "c": (None, None, None, True), "d": (50, 0, 0.0, False)}


def test_pooled_measures(spark, tmp_path):
    """Two made-up sites of a task without landmarks, and one too small to report anything."""
    rng = random.Random(2)
    site = lambda k, n: [("icu_readmission", 0, f"{k}-{i}", rng.randint(0, 100) / 100, rng.randint(0, 1)) for i in range(n)]
    sites = [site(0, 200), site(1, 300), site(2, 9)]
    schema = "task_name string, lead int, stay_id string, y_prob double, label int"
    reports = [pooling_jobs.write_site_measures(spark.createDataFrame(s, schema), str(tmp_path / str(k)), {}) for k, s in enumerate(sites)]
    got = {(r["measure"], round(r["point"], 2)): (r["n_sites"], r["n"], r["value"]) for r in pooling_jobs.pool_reports(reports).collect()}

    def pooled(part, value, points):
        """Each site's own value over the rows that ``part`` picks, pooled where there are ten or more."""
        for point in points:
            own = [[r for r in s if part(r, point)] for s in sites]
            own = [[value(r, point) for r in s] for s in own if len(s) >= 10]
            if own:
                yield point, (len(own), sum(map(len, own)), sum(map(sum, own)) / sum(map(len, own)))

    tenth, grid = lambda r: min(int(r[3] * 10 + 1e-9), 9), [k / 100 for k in range(1, 100)]
    want = {("observed", k): v for k, v in pooled(lambda r, k: tenth(r) == k, lambda r, k: r[4], range(10))}
    want |= {("expected", k): v for k, v in pooled(lambda r, k: tenth(r) == k, lambda r, k: r[3], range(10))}
    want |= {("tpr", k): v for k, v in pooled(lambda r, k: r[4] == 1, lambda r, k: r[3] >= k, grid)}
    want |= {("fpr", k): v for k, v in pooled(lambda r, k: r[4] == 0, lambda r, k: r[3] >= k, grid)}
    want |= {("ppv", k): v for k, v in pooled(lambda r, k: r[3] >= k, lambda r, k: r[4], grid)}
    want |= {("net_benefit", k): v for k, v in pooled(lambda r, k: True, lambda r, k: (r[3] >= k) * (r[4] - (1 - r[4]) * k / (1 - k)), grid)}
    bins = [(want["observed", k][1], abs(want["observed", k][2] - want["expected", k][2])) for k in range(10) if ("observed", k) in want]
    want["ece", 0] = 2, sum(n for n, _ in bins), sum(n * miss for n, miss in bins) / sum(n for n, _ in bins)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value), key
