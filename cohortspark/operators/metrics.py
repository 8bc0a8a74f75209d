"""Report metrics as grouped aggregations.

Every metric takes grouping columns, so one implementation serves tasks,
landmarks, subgroups and bootstrap replicates. Curve metrics aggregate rows to
one row per distinct score first; running sums over scores use the
range-partitioned helper, so no group is sorted in a single task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .ranking import grouped_running_sums

SMALL_CELL = 10


def _div(a, b):
    return F.try_divide(a.cast("double") if hasattr(a, "cast") else a, b)


def score_counts(rows: DataFrame, group_cols: list, score_col: str = "y_prob", label_col: str = "label",
                 weight_col: str | None = None) -> DataFrame:
    """(group..., score, pos, neg): labelled rows per distinct score (optionally weighted)."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    return (rows.groupBy(*group_cols, F.col(score_col).alias("score"))
            .agg(F.sum(F.when(F.col(label_col) == 1, w).otherwise(0)).alias("pos"),
                 F.sum(F.when(F.col(label_col) == 1, 0).otherwise(w)).alias("neg")))


def curve_points(rows: DataFrame, group_cols: list) -> DataFrame:
    """Per distinct score: pos, neg, tp and fp (rows at or above it), P and N of the group."""
    sc = score_counts(rows, group_cols)
    cum = grouped_running_sums(sc, group_cols, ["score"], ["pos", "neg"], descending=True)
    tot = sc.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(tot, group_cols).withColumnsRenamed({"pos_cum": "tp", "neg_cum": "fp"})


def auroc(rows: DataFrame, group_cols: list, points: DataFrame | None = None) -> DataFrame:
    """(group..., n, n_pos, auroc): exact Mann-Whitney AUROC, ties counting one half; null with one class.

    This and the other curve metrics take the ``curve_points`` of the rows if these are stored already.
    """
    pts = curve_points(rows, group_cols) if points is None else points
    # negatives strictly below a score = N - fp (fp counts negatives at or above it)
    contrib = F.col("pos") * ((F.col("N") - F.col("fp")) + F.lit(0.5) * F.col("neg"))
    agg = pts.groupBy(*group_cols).agg(F.first("P").alias("P"), F.first("N").alias("N"),
                                       F.sum(contrib).alias("_u"))
    return agg.select(*group_cols, (F.col("P") + F.col("N")).cast("long").alias("n"),
                      F.col("P").cast("long").alias("n_pos"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_u") / (F.col("P").cast("double") * F.col("N"))).alias("auroc"))


def roc_curve(rows: DataFrame, group_cols: list, points: DataFrame | None = None) -> DataFrame:
    pts = curve_points(rows, group_cols) if points is None else points
    return pts.select(*group_cols, F.col("score").alias("threshold"), F.col("tp").cast("long").alias("tp"),
                      F.col("fp").cast("long").alias("fp"), _div(F.col("tp"), F.col("P")).alias("tpr"),
                      _div(F.col("fp"), F.col("N")).alias("fpr"))


def pr_curve(rows: DataFrame, group_cols: list, points: DataFrame | None = None) -> DataFrame:
    pts = curve_points(rows, group_cols) if points is None else points
    return pts.select(*group_cols, F.col("score").alias("threshold"),
                      _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      _div(F.col("tp"), F.col("P")).alias("recall"),
                      _div(F.col("P"), F.col("P") + F.col("N")).alias("baseline"))


def auprc(rows: DataFrame, group_cols: list, points: DataFrame | None = None) -> DataFrame:
    """Average precision = sum over distinct scores (descending) of delta-recall x precision, and its lift."""
    pts = curve_points(rows, group_cols) if points is None else points
    term = F.col("pos") / F.col("P") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    agg = pts.groupBy(*group_cols).agg(F.first("P").alias("P"), F.first("N").alias("N"),
                                       F.sum(F.when(F.col("P") > 0, term)).alias("_ap"))
    prev = _div(F.col("P"), F.col("P") + F.col("N"))
    return agg.select(*group_cols, (F.col("P") + F.col("N")).cast("long").alias("n"),
                      F.col("P").cast("long").alias("n_pos"),
                      F.when(F.col("P") > 0, F.col("_ap")).alias("ap"), prev.alias("prevalence"),
                      F.when(F.col("P") > 0, _div(F.col("_ap"), prev)).alias("lift"))


def operating_point(rows: DataFrame, group_cols: list, threshold_col: str) -> DataFrame:
    alert = F.col("y_prob") >= F.col(threshold_col)
    pos = F.col("label") == 1
    agg = rows.groupBy(*group_cols).agg(
        F.first(threshold_col).alias("threshold"),
        F.count_if(alert & pos).alias("tp"), F.count_if(alert & ~pos).alias("fp"),
        F.count_if(~alert & ~pos).alias("tn"), F.count_if(~alert & pos).alias("fn"))
    return agg.select(*group_cols, "threshold", "tp", "fp", "tn", "fn",
                      _div(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
                      _div(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
                      _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("ppv"),
                      _div(F.col("tn"), F.col("tn") + F.col("fn")).alias("npv"))


def reliability_bins(rows: DataFrame, group_cols: list, n_bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col("y_prob") * n_bins), F.lit(n_bins - 1)).cast("int")
    bins = rows.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("observed"), F.avg("y_prob").alias("expected"))
    w = Window.partitionBy(*group_cols)
    return bins.withColumn(
        "ece", F.sum(F.col("n") * F.abs(F.col("observed") - F.col("expected"))).over(w) / F.sum("n").over(w))


def calibration_summary(rows: DataFrame, group_cols: list) -> DataFrame:
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("prevalence"), F.avg("y_prob").alias("mean_p"),
        F.avg((F.col("y_prob") - F.col("label")) ** 2).alias("brier"), F.sum("label").alias("_sy"),
        F.sum("y_prob").alias("_sp"))
    return agg.select(*group_cols, "n", "prevalence", "mean_p", "brier",
                      F.when(F.col("_sp") != 0, F.col("_sy") / F.col("_sp")).alias("oe_ratio"))


def calibration_slope(rows: DataFrame, group_cols: list, max_iter: int = 100, tol: float = 1e-8,
                      clip: float = 1e-6) -> DataFrame:
    """Logistic recalibration of the label on logit(p): intercept and slope by Newton steps.

    Rows are reduced to counts per score and label once. Each Newton step is then one grouped
    aggregation over all groups (gradient and Hessian sums); only those per-group sums reach
    the driver. Null when the group
    has one class, constant x or separated classes (no finite maximum).
    """
    spark = rows.sparkSession
    q = F.least(F.greatest(F.col("y_prob"), F.lit(clip)), F.lit(1 - clip))
    base = checkpoint(rows.groupBy(*group_cols, F.log(q / (1 - q)).alias("x"), F.col("label").cast("double").alias("y")).agg(F.count(F.lit(1)).alias("k")))
    stats = base.groupBy(*group_cols).agg(
        F.sum("k").alias("n"), F.sum(F.col("y") * F.col("k")).alias("sy"), F.min("x").alias("xmin"), F.max("x").alias("xmax"),
        F.min(F.when(F.col("y") == 1, F.col("x"))).alias("x1min"), F.max(F.when(F.col("y") == 1, F.col("x"))).alias("x1max"),
        F.min(F.when(F.col("y") == 0, F.col("x"))).alias("x0min"), F.max(F.when(F.col("y") == 0, F.col("x"))).alias("x0max"),
    ).collect()
    key = lambda r: tuple(r[c] for c in group_cols)
    params, fit, n = {}, {}, {}
    for r in stats:
        k = key(r)
        n[k] = r["n"]
        one_class = r["sy"] == 0 or r["sy"] == r["n"]
        const_x = r["xmin"] == r["xmax"]
        separated = (not one_class) and (r["x1min"] >= r["x0max"] or r["x1max"] <= r["x0min"])
        if not (one_class or const_x or separated):
            params[k] = (0.0, 0.0)
    converged = {k: False for k in params}
    failed = set()
    for _ in range(max_iter):
        active = [k for k in params if not converged[k] and k not in failed]
        if not active:
            break
        pdf = spark.createDataFrame([(*k, *params[k]) for k in active], [*group_cols, "_a", "_b"])
        cur = base.join(F.broadcast(pdf), group_cols)
        s = 1 / (1 + F.exp(-(F.col("_a") + F.col("_b") * F.col("x"))))
        wgt, miss = F.col("k") * s * (1 - s), F.col("k") * (F.col("y") - s)
        sums = cur.groupBy(*group_cols).agg(
            F.sum(miss).alias("g0"), F.sum(miss * F.col("x")).alias("g1"),
            F.sum(wgt).alias("h00"), F.sum(wgt * F.col("x")).alias("h01"),
            F.sum(wgt * F.col("x") * F.col("x")).alias("h11")).collect()
        for r in sums:
            k = key(r)
            g0, g1, h00, h01, h11 = r["g0"], r["g1"], r["h00"], r["h01"], r["h11"]
            if math.hypot(g0, g1) < tol:
                converged[k] = True
                continue
            det = h00 * h11 - h01 * h01
            if not (det > 0 and math.isfinite(det)):
                failed.add(k)
                continue
            a, b = params[k]
            params[k] = (a + (h11 * g0 - h01 * g1) / det, b + (h00 * g1 - h01 * g0) / det)
    from pyspark.sql import types as T
    out = []
    for r in stats:
        k = key(r)
        if k in params and k not in failed and all(math.isfinite(v) for v in params[k]):
            out.append((*k, int(n[k]), params[k][0], params[k][1], bool(converged[k])))
        else:
            out.append((*k, int(n[k]), None, None, False))
    fields = list(rows.select(*group_cols).schema.fields) + [
        T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType()),
        T.StructField("slope", T.DoubleType()), T.StructField("converged", T.BooleanType())]
    return spark.createDataFrame(out, T.StructType(fields))


def threshold_counts(rows: DataFrame, group_cols: list, steps: int = 100) -> DataFrame:
    """(group..., t, tp, fp, P, N) at t = 1/steps .. (steps-1)/steps: rows scoring t or more, by label, and the group's totals.

    Each row falls in the bucket of the largest threshold it reaches, so the
    thresholds need one running sum over at most ``steps`` buckets per group.
    """
    y = F.col("y_prob")
    j0 = F.floor(y * steps).cast("int")
    j = F.when((j0 + 1) / F.lit(float(steps)) <= y, j0 + 1).otherwise(j0)
    j = F.when(j / F.lit(float(steps)) > y, j - 1).otherwise(j)
    j = F.least(j, F.lit(steps - 1))
    b = rows.groupBy(*group_cols, j.alias("_j")).agg(F.count_if(F.col("label") == 1).alias("_p"),
                                                     F.count_if(F.col("label") != 1).alias("_q"))
    tot = b.groupBy(*group_cols).agg(F.sum("_p").alias("P"), F.sum("_q").alias("N"))
    grid = tot.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("_t"))
    w = Window.partitionBy(*group_cols).orderBy(F.col("_t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(b.withColumnRenamed("_j", "_t"), [*group_cols, "_t"], "left")
            .select(*group_cols, (F.col("_t") / F.lit(float(steps))).alias("t"),
                    F.sum(F.coalesce("_p", F.lit(0))).over(w).alias("tp"), F.sum(F.coalesce("_q", F.lit(0))).over(w).alias("fp"), "P", "N"))


def net_benefit(counts: DataFrame, group_cols: list) -> DataFrame:
    """Net benefit at each threshold of ``threshold_counts`` against treat-all and treat-none."""
    n, t = F.col("P") + F.col("N"), F.col("t")
    odds, prev = t / (1 - t), F.col("P") / n
    return counts.select(*group_cols, "t", (F.col("tp") / n - F.col("fp") / n * odds).alias("nb_model"),
                         (prev - (1 - prev) * odds).alias("nb_all"), F.lit(0.0).alias("nb_none"))


def decision_curve(rows: DataFrame, group_cols: list, steps: int = 100) -> DataFrame:
    """Net benefit at t = 1/steps .. (steps-1)/steps against treat-all and treat-none."""
    return net_benefit(threshold_counts(rows, group_cols, steps), group_cols)


def hide_small(table: DataFrame, keys: list, cells: list, shown: list = ()) -> DataFrame:
    """Hide what a count from 1 to 9 decides: null all values of a row with such a cell, and flag it.

    ``cells`` are all counts that the row's values would reveal, whether they stand in it or
    not. ``keys`` always stay, and the counts ``shown`` do unless they are small themselves.
    """
    small = F.coalesce(reduce(lambda a, b: a | b, (F.round(c).between(1, SMALL_CELL - 1) for c in cells)), F.lit(False))
    own = lambda c: F.when(F.col(c).between(1, SMALL_CELL - 1), None).otherwise(F.col(c)).alias(c)
    return table.select(*keys, *map(own, shown), *[F.when(small, None).otherwise(F.col(c)).alias(c) for c in table.columns
                                                   if c not in (*keys, *shown)], small.alias("suppressed"))


def poisson1(u) -> F.Column:
    """Poisson(1) draw by inverse CDF from a uniform u in [0, 1)."""
    cdf, term, expr = 0.0, math.exp(-1.0), None
    for k in range(0, 20):
        cdf += term
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        term /= (k + 1)
    return expr.otherwise(F.lit(20))


def bootstrap_auroc(rows: DataFrame, group_cols: list, unit_col: str, replicates: int = 200, seed: int = 0) -> DataFrame:
    """(group..., lower, upper, n_replicates): 2.5th and 97.5th percentiles of replicate AUROC.

    Replicate r weighs each resampled unit by a Poisson(1) draw from
    xxhash64(seed, unit, r), which repeats for a seed whatever the partitioning. Rows are
    reduced to weighted counts per group, replicate and distinct score, with map-side
    combining before any shuffle.
    """
    reps = rows.select(*group_cols, unit_col, F.col("y_prob").alias("_s"), "label",
                       F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("_rep"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(unit_col), F.col("_rep")), F.lit(4294967296)) / F.lit(4294967296.0)
    reps = reps.withColumn("_w", poisson1(u)).filter(F.col("_w") > 0)
    g = [*group_cols, "_rep"]
    sc = reps.groupBy(*g, "_s").agg(F.sum(F.when(F.col("label") == 1, F.col("_w")).otherwise(0)).alias("pos"),
                                    F.sum(F.when(F.col("label") == 1, 0).otherwise(F.col("_w"))).alias("neg"))
    w = Window.partitionBy(*g).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    sc = sc.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    per = sc.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                             F.sum(F.col("pos") * (F.col("_below") + 0.5 * F.col("neg"))).alias("_u"))
    per = per.filter((F.col("P") > 0) & (F.col("N") > 0)).withColumn("_auc", F.col("_u") / (F.col("P") * F.col("N")))
    return per.groupBy(*group_cols).agg(
        F.percentile("_auc", F.array(F.lit(0.025), F.lit(0.975))).alias("_q"),
        F.count(F.lit(1)).cast("int").alias("n_replicates")).select(
        *group_cols, F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"), "n_replicates")


def binned_auroc(rows: DataFrame, group_cols: list, parts: int = 22) -> DataFrame:
    """AUROC from scores in about ``parts`` * ``parts`` bins of equally many rows: one small window per group.

    Bins follow each group's own scores, however close they lie, and a score that is an edge has
    a bin of its own. So no bin with several scores holds much more than ``1 / parts**2`` of the
    rows, and the result is off by about that much at most.
    """
    edges = F.percentile_approx("y_prob", F.array(*[F.lit(k / parts ** 2) for k in range(1, parts ** 2 + 1)]), 20 * parts ** 2)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("_edges", i * parts + 1, F.lit(parts)))
    bounds = rows.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group_cols]).agg(edges.alias("_edges")).withColumn("_parts", cut)
    same = reduce(lambda a, b: a & b, (rows[c].eqNullSafe(F.col(f"_of_{c}")) for c in group_cols))
    # An edge is looked up among the last ones of all parts, then within its part
    part = F.size(F.filter("_parts", lambda p: p[parts - 1] < F.col("y_prob")))
    within = F.coalesce(F.get("_parts", F.col("_part")), F.array().cast("array<double>"))
    place = F.col("_part") * (parts + 1) + F.size(F.filter(within, lambda e: e < F.col("y_prob")))
    binned = rows.join(bounds, same).withColumn("_part", part).withColumn("_s", 2 * place + F.array_contains(within, F.col("y_prob")).cast("int"))
    sc = score_counts(binned, group_cols, "_s")
    w = Window.partitionBy(*group_cols).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    sc = sc.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    per = sc.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                      F.sum(F.col("pos") * (F.col("_below") + 0.5 * F.col("neg"))).alias("_u"))
    return per.select(*group_cols, (F.col("P") + F.col("N")).cast("long").alias("n"),
                      F.col("P").cast("long").alias("n_pos"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P") * F.col("N")))
                      .alias("auroc_approx"))
