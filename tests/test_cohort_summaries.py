"""Cohort summaries, splits and table one against plain pandas and hashlib on the small tables."""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohortspark.operators import cohorts as C
from cohortspark.plans import cohort_jobs as J
from cohortspark.plans.context import Site


def test_fingerprint_matches_hashlib(spark, sf001):
    cohorts = Site(spark, sf001).cohorts.toPandas()
    got = {r["task"]: r for r in J.fingerprint(spark, sf001).collect()}
    for task, g in cohorts.groupby("task"):
        enc = sorted(set(g["hospitalization_join_id"]), key=lambda s: s.encode())
        preds = sorted(g["prediction_id"], key=lambda s: s.encode())
        assert got[task]["encounters_sha1"] == hashlib.sha1("\n".join(enc).encode()).hexdigest()
        assert got[task]["predictions_sha1"] == hashlib.sha1("".join(p + "\n" for p in preds).encode()).hexdigest()
        assert got[task]["n_predictions"] == len(g) and got[task]["n_encounters"] == len(enc)


def test_splits_disjoint_and_three_quarters(spark, sf001):
    for r in J.split_audit(spark, sf001).collect():
        assert r["n_shared"] == 0
        n = r["n_train"] + r["n_test"]
        assert r["n_train"] == int(np.floor(0.75 * n))


def test_block_split_orders_by_first_prediction(spark, sf001):
    s = J.block_split(spark, sf001).toPandas()
    train, test = s[s.split == "train"], s[s.split == "test"]
    if len(train) and len(test):
        assert train.first_prediction_dttm.max() <= test.first_prediction_dttm.min()


def test_cohort_counts_cover_every_group(spark, sf001):
    got = J.cohort_counts(spark, sf001).toPandas()
    assert len(got) == 15 and set(got.split_group) == {"train", "test", "all"}
    c = Site(spark, sf001).cohorts.toPandas()
    for task in C.TASKS:
        row = got[(got.task == task) & (got.split_group == "all")].iloc[0]
        sub = c[c.task == task]
        assert row.n_rows == len(sub) and row.n_encounters == sub.hospitalization_join_id.nunique()


def test_class_weights(spark, sf001):
    c = Site(spark, sf001).cohorts.toPandas()
    for r in J.class_weights(spark, sf001).collect():
        tr = c[(c.task == r["task"]) & (c.split == "train")]
        p = int((tr.label == 1).sum())
        assert r["n_pos"] == p and r["n_neg"] == len(tr) - p
        assert r["pos_weight"] == ((len(tr) - p) / p if p else 1.0)


def test_table_one_exact_percentiles_and_suppression(spark, sf01):
    m = Site(spark, sf01).mortality.toPandas()
    t1 = J.table_one(spark, sf01).toPandas()
    ages = np.sort(m.age_at_admission.dropna().to_numpy())
    for level, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        want = ages[int(np.ceil(p * len(ages))) - 1]
        got = t1[(t1.split_group == "all") & (t1.label_group == "all") & (t1.variable == "age") & (t1.level == level)]
        assert got.value.iloc[0] == want
    small = t1[t1.suppressed]
    assert small.n.isna().all() and small.value.isna().all()
    assert (t1[~t1.suppressed & t1.n.notna()].n >= 10).all()


def test_holdout_encounters_are_test_encounters(spark, sf001):
    c = Site(spark, sf001).cohorts.toPandas()
    want = set(c[c.split == "test"].hospitalization_join_id)
    assert {r[0] for r in J.holdout_encounters(spark, sf001).collect()} == want


def test_date_split(spark, sf001):
    g = Site(spark, sf001).daily.toPandas()
    first = g.groupby("hospitalization_join_id").prediction_dttm.min().dt.date
    want = {k: ("train" if d <= pd.Timestamp("2024-04-30").date() else "test")
            for k, d in first.items() if not (pd.Timestamp("2024-04-30").date() < d < pd.Timestamp("2024-06-01").date())}
    assert {r[0]: r[1] for r in J.date_split(spark, sf001).collect()} == want


def test_read_site_tables_counts(spark, sf001):
    import os
    got = {r["table_name"]: r for r in J.read_site_tables(spark, sf001).collect()}
    v = pd.read_parquet(os.path.join(sf001, "clif_vitals.parquet"))
    assert got["clif_vitals"]["rows_read"] == len(v)
    assert got["clif_vitals"]["rows_repeated"] == len(v) - len(v.drop_duplicates())
    miss = v.hospitalization_id.isna() | (v.hospitalization_id.str.strip() == "") | v.recorded_dttm.isna()
    assert got["clif_vitals"]["rows_missing_required"] == int(miss.sum())


def test_localize_time_offsets(spark, sf001):
    df = J.localize_time(spark, sf001).filter(F.col("recorded_dttm").isNotNull())
    hours = df.select(((F.unix_micros(F.col("recorded_dttm")) -
                        F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                                         F.col("local_dttm"))) / 3.6e9).alias("h")).distinct().collect()
    assert {r[0] for r in hours} <= {5.0, 6.0}


def test_attach_encounter_keeps_every_row(spark, sf001):
    site = Site(spark, sf001)
    assert J.attach_encounter(spark, sf001).count() == site.tables.labs.count()


def test_approx_age_quartiles_rank_error(spark, sf01):
    c = Site(spark, sf01).cohorts.toPandas().dropna(subset=["age_at_admission"])
    for r in J.approx_age_quartiles(spark, sf01).collect():
        g = np.sort(c[(c.task == r["task"]) & (c.split == r["split"]) & (c.label == r["label"])].age_at_admission)
        assert len(g) == r["n"]
        for p, v in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            assert v in set(g)
            lo, hi = np.searchsorted(g, v, "left") + 1, np.searchsorted(g, v, "right")
            assert lo - 0.01 * len(g) - 1 <= p * len(g) <= hi + 0.01 * len(g) + 1


def test_split_consistency(spark, sf001):
    c = Site(spark, sf001).cohorts.toPandas()[["task", "hospitalization_join_id", "split"]].drop_duplicates()
    got = {(r["task_a"], r["task_b"]): (r["n_shared"], r["n_split_differs"])
           for r in J.split_consistency(spark, sf001).collect()}
    m = c.merge(c, on="hospitalization_join_id")
    m = m[m.task_x < m.task_y]
    want = {(a, b): (g.hospitalization_join_id.nunique(),
                     g[g.split_x != g.split_y].hospitalization_join_id.nunique())
            for (a, b), g in m.groupby(["task_x", "task_y"])}
    assert got == want


def test_block_split_laws_on_random_rows(spark):
    import datetime as dt
    import random

    from cohortspark.operators import cohorts as Co
    rng = random.Random(11)
    rows = [(f"e{rng.randint(0, 60)}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 500)))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "hospitalization_join_id string, prediction_dttm timestamp_ntz")
    s = Co.block_split(df).toPandas()
    n = len(s)
    assert n == len({r[0] for r in rows})
    assert (s.split == "train").sum() == int(np.floor(0.75 * n))
    order = s.sort_values(["first_prediction_dttm", "hospitalization_join_id"]).split.tolist()
    assert order == sorted(order, key=lambda x: x != "train")


def test_stitch_quality(spark, sf001):
    import os
    h = pd.read_parquet(os.path.join(sf001, "clif_hospitalization.parquet"))
    idx = Site(spark, sf001).index.toPandas()
    got = J.stitch_quality(spark, sf001).first()
    h = h.merge(idx[["hospitalization_id", "hospitalization_join_id"]], on="hospitalization_id")
    h = h.sort_values(["patient_id", "admission_dttm", "hospitalization_id"])
    end = h.discharge_dttm.fillna(pd.Timestamp.max.tz_localize("UTC"))
    prev = end.groupby(h.patient_id).transform(lambda s: s.cummax().shift(1))
    gap = h.admission_dttm - prev
    assert got["n_stays"] == len(h) and got["n_patients"] == h.patient_id.nunique()
    assert got["n_encounters"] == h.hospitalization_join_id.nunique()
    assert got["n_merged_stays"] == int((h.hospitalization_id != h.hospitalization_join_id).sum())
    assert got["n_overlapping_stays"] == int((gap < pd.Timedelta(0)).sum())
    assert got["n_open_stays"] == int(h.discharge_dttm.isna().sum())
    assert got["n_gap_exactly_at_limit"] == int((gap == pd.Timedelta(hours=6)).sum())


def test_fingerprint_of_many_runs_of_ids(spark):
    import hashlib

    from pyspark.sql import functions as F

    from cohortspark.plans.cohort_jobs import ordered_sha1
    ids = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "sepsis").otherwise("ltach").alias("task"), (F.col("id") % 20_011).cast("string").alias("id"))
    want = {t: sorted(str(i % 20_011) for i in range(30_000) if (i % 3 == 0) == (t == "sepsis")) for t in ("sepsis", "ltach")}
    for what, text in (("joined", "\n".join), ("terminated", lambda own: "".join(f"{i}\n" for i in own))):
        found = ordered_sha1(ids, what)
        assert {r["task"]: (r["n"], r["sha1"]) for r in found.collect()} == {t: (len(own), hashlib.sha1(text(own).encode()).hexdigest()) for t, own in want.items()}
    # the single task that hashes gets runs of ids, not one row per id
    assert "_packed_ids" in found._jdf.queryExecution().analyzed().toString()


def test_hours_are_unfolded_by_many_tasks(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from cohortspark.operators.grids import hourly_grid
    day = dt.datetime(2024, 1, 1)
    bounds = spark.createDataFrame([(f"e{i}", day, day + dt.timedelta(hours=50)) for i in range(40)], "hospitalization_join_id string, start timestamp_ntz, end timestamp_ntz")
    grid = hourly_grid(bounds.groupBy("hospitalization_join_id").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    assert grid.count() == 2000 and grid.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
