"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it reaches.

    ``links`` has columns a and b. Each pass hangs every node below its smallest
    neighbour, shortens those chains once and replaces the links by links between
    the tops, so long chains need few passes. Returns (node, label); nodes without a
    link are absent, and so are links with a null end. Only the count of remaining
    links reaches the driver.
    """
    links = checkpoint(links.where("a <> b").select("a", "b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
            "node", F.least("node", "m").alias("up"))
        parent = checkpoint(parent)
        above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        parent = checkpoint(parent.join(above, "up").select("node", "top"))
        if labels is None:
            labels = parent.select("node", F.col("top").alias("label"))
        else:
            step = parent.select(F.col("node").alias("label"), "top")
            labels = checkpoint(labels.join(step, "label", "left").select("node", F.coalesce("top", "label").alias("label")))
        for end in ("a", "b"):
            links = links.join(parent.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("top", end)
        links = checkpoint(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("label"))
