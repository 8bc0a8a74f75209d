"""Global order without a single-partition window.

Ranks and running sums over a whole table (or over a few large groups) would
otherwise put every row in one task. Both helpers range-partition the rows,
total each range, turn the small table of range totals into offsets and finish
with windows inside each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(df: DataFrame, order_cols: list, rank_col: str = "rank",
                      num_buckets: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add a 1-based row number over the whole frame in ``order_cols`` order.

    ``order_cols`` must make the order total. The range-partitioned rows are
    checkpointed so the bucket of each row is fixed before it is counted; the
    offsets table has one row per bucket.
    """
    nb = num_buckets or _buckets(df)
    ranged = checkpoint(df.repartitionByRange(nb, *order_cols).withColumn("_bucket", F.spark_partition_id()))
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bucket", F.coalesce(
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"), F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"))
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), "_bucket")
            .withColumn(rank_col, F.row_number().over(w) + F.col("_offset"))
            .withColumnRenamed("_total", total_col or "_total")
            .drop("_bucket", "_offset", *([] if total_col else ["_total"])))


def grouped_running_sums(df: DataFrame, group_cols: list, order_cols: list, value_cols: list,
                         descending: bool = False, suffix: str = "_cum",
                         num_buckets: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` within each group, in ``order_cols`` order.

    Rows with equal order keys must already be aggregated (one row per key), so
    the result does not depend on tie order. Works when one group holds most rows:
    rows are range-partitioned on (group, order), each range is totalled per
    group, and a window over the small (range, group) table gives the offsets.
    """
    nb = num_buckets or _buckets(df)
    okeys = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    ranged = checkpoint(df.repartitionByRange(nb, *[F.col(g) for g in group_cols], *okeys)
                        .withColumn("_bucket", F.spark_partition_id()))
    totals = ranged.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    wb = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(wb), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    w = (Window.partitionBy(*group_cols, "_bucket").orderBy(*okeys)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(offsets, [*group_cols, "_bucket"])
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.sum(v).over(w) + F.col(f"_o_{v}"))
    return out.drop("_bucket", *[f"_o_{v}" for v in value_cols])
