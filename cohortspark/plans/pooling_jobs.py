"""Pooling the evaluations of several sites from what they share: aggregates with the count behind each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..sources.store import write_shareable
from .report_jobs import G, NON_SEPSIS, landmarks_with_outcome, lead_time_sensitivity_of, risk_trajectory_of

KEYS = [*G, "measure", "point"]


def site_measures(rows: DataFrame) -> DataFrame:
    """A site's evaluation rows as (task_name, lead, measure, point, n, value), without values that fewer than ten rows decide.

    observed, expected: per tenth of risk (point), of its rows. net_benefit: at threshold
    ``point``, of all rows. tpr, fpr, ppv: at scores of ``point`` or more, of positives,
    negatives and alerts. sensitivity, risk_0, risk_1: of stays, for tasks with landmarks.
    """
    def measure(table: DataFrame, point: Column, **values: tuple[str | Column, str]) -> DataFrame:
        cells = [F.struct(F.lit(name).alias("measure"), point.cast("double").alias("point"), (F.col(n) if isinstance(n, str) else n).cast("long").alias("n"),
                          F.col(value).alias("value")) for name, (n, value) in values.items()]
        return table.select(*G, F.inline(F.array(*cells)))

    counts = M.threshold_counts(rows, G)
    alerts = F.col("tp") + F.col("fp")
    rates = counts.select("*", F.try_divide("tp", "P").alias("tpr"), F.try_divide("fp", "N").alias("fpr"), F.try_divide("tp", alerts).alias("ppv"))
    benefit = M.net_benefit(counts, G).join(counts.select(*G, "t", (F.col("P") + F.col("N")).alias("n")), [*G, "t"])
    lm = landmarks_with_outcome(rows)
    risk = risk_trajectory_of(lm)
    usual = F.col("task_name").isin(NON_SEPSIS)
    parts = [
        measure(M.reliability_bins(rows.filter(usual), G), F.col("bin"), observed=("n", "observed"), expected=("n", "expected")),
        measure(benefit.filter(usual), F.col("t"), net_benefit=("n", "nb_model")),
        measure(rates, F.col("t"), tpr=("P", "tpr"), fpr=("N", "fpr"), ppv=(alerts, "ppv")),
        measure(lead_time_sensitivity_of(lm), F.lit(0), sensitivity=("n_pos_stays", "sensitivity")),
        *(measure(risk.filter(F.col("outcome") == k), F.lit(0), **{f"risk_{k}": ("n_stays", "mean_risk")}) for k in (0, 1)),
    ]
    return reduce(DataFrame.unionByName, parts).filter(F.col("n") >= M.SMALL_CELL)


def write_site_measures(rows: DataFrame, path: str, key: dict) -> DataFrame:
    """Write a site's measures as its shareable report; columns that identify rows are refused."""
    return write_shareable(site_measures(rows), path, key)


def pool_reports(reports: list[DataFrame]) -> DataFrame:
    """Pool written site reports: per measure the sites that report it, their summed n and their mean weighted by n.

    ``ece`` is the calibration error of the pooled bins, so it isn't a mean of the sites' errors.
    """
    tagged = [r.withColumn("site", F.lit(k)) for k, r in enumerate(reports)]
    rows = reduce(DataFrame.unionByName, tagged)
    pooled = rows.groupBy(*KEYS).agg(F.countDistinct("site").alias("n_sites"), F.sum("n").alias("n"),
                                     (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"))
    bins = pooled.filter(F.col("measure").isin("observed", "expected")).groupBy(*G, "point").agg(
        F.max("n").alias("n"), F.abs(F.sum(F.when(F.col("measure") == "observed", F.col("value")).otherwise(-F.col("value")))).alias("miss"))
    sites = rows.filter(F.col("measure") == "observed").groupBy(*G).agg(F.countDistinct("site").alias("n_sites"))
    error = bins.groupBy(*G).agg(F.sum("n").alias("n"), (F.sum(F.col("miss") * F.col("n")) / F.sum("n")).alias("value")).join(sites, G)
    return pooled.unionByName(error.select(*G, F.lit("ece").alias("measure"), F.lit(0.0).alias("point"), "n_sites", "n", "value"))
