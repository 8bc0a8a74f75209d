"""Recalibration of shipped scores on a site's own outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import global_row_number


def with_earlier_stays(rows: DataFrame, groups: list, share: float = 0.75) -> DataFrame:
    """Add ``fits``: whether a row's stay is among its group's first by (earliest prediction, stay).

    The first floor(share * n) of a group's n stays fit. Ranks are global, so no group is
    sorted in one task.
    """
    rows = rows.withColumn("_of", F.struct(*groups))  # unlike its fields, a struct equals itself if one of them is null
    stays = rows.groupBy("_of", "stay_id").agg(F.min("prediction_dttm").alias("_first"))
    ranked = global_row_number(stays, ["_of", "_first", "stay_id"], "_rank")
    sizes = ranked.groupBy("_of").agg(F.count(F.lit(1)).alias("_n"), F.min("_rank").alias("_start"))
    fits = F.col("_rank") - F.col("_start") < F.floor(F.col("_n") * share)
    return rows.join(ranked.join(sizes, "_of").select("_of", "stay_id", fits.alias("fits")), ["_of", "stay_id"]).drop("_of")


def isotonic_scores(fitting: DataFrame, rows: DataFrame, groups: list) -> DataFrame:
    """Add y_cal to ``rows``: the non-decreasing function of y_prob closest to the labels of ``fitting``, per group.

    Neighbouring scores that would make the function fall are pooled, in each partition first
    and then across them. Between fitted scores the function is linear, beyond them constant,
    and without fitting rows y_cal is null. ``groups`` must have few distinct values, such as
    tasks and model versions, since each is a model of its own.
    """
    counts = fitting.groupBy(*groups, "y_prob").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")).persist()
    out = []
    for key in rows.select(*groups).distinct().collect():
        own = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.lit(key[g])) for g in groups))
        seen, mine = counts.filter(own), rows.filter(own)
        if seen.isEmpty():
            out.append(mine.withColumn("y_cal", F.lit(None).cast("double")))
            continue
        model = IsotonicRegression(featuresCol="y_prob", labelCol="label", weightCol="weight", predictionCol="y_cal").fit(seen)
        out.append(model.transform(mine))
    counts.unpersist()
    return reduce(DataFrame.unionByName, out) if out else rows.withColumn("y_cal", F.lit(None).cast("double"))
