"""Benchmark decontamination: find short test items inside long documents.

The share of an item's shingles that a document holds (containment) is what counts, not
their similarity, since the document may be far longer. A MinHash of an item is one of
its shingles, and a document that contains the share c of the item holds that shingle
with probability c. Items are partitioned by size, and each size gets as many smallest
hashes as it takes to leave no doubt: a document that lacks all k = q - need + 1 of them
(q shingles, ``need`` of them required) can't reach the limit. So the search loses
nothing, and exact shingle counts confirm what it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 80
BROADCAST_ROWS = 1_000_000


def with_shingles(rows: DataFrame, key: str) -> DataFrame:
    """(key, shingle) per run of five words: lower-cased, letters and digits only, hashed.

    Fewer words are one shingle, no words none. A shingle comes as often as it occurs.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    rows = rows.where(F.col(key).isNotNull()).select(key, words.alias("w"))
    starts = F.slice("w", 1, F.greatest(F.size("w") - (SHINGLE_WORDS - 1), F.least(F.size("w"), F.lit(1))))
    hashes = F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get("w", i + k) for k in range(1, SHINGLE_WORDS))))
    return rows.select(key, F.explode(hashes).alias("shingle"))


def item_sketches(items: DataFrame, containment: int = CONTAINMENT) -> DataFrame:
    """(item_id, shingle, size, need, sketched) for every shingle of every item."""
    sized = with_shingles(items, "item_id").distinct()
    by_item = Window.partitionBy("item_id")
    sized = (sized.withColumn("size", F.count(F.lit(1)).over(by_item))
             .withColumn("need", F.ceil(F.col("size") * containment / 100)))
    rank = F.row_number().over(by_item.orderBy(F.xxhash64("shingle"), "shingle"))
    return sized.withColumn("sketched", rank <= F.col("size") - F.col("need") + 1)


def contained_items(docs: DataFrame, items: DataFrame, containment: int = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item of which it holds ``containment`` percent or more.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns doc_id, item_id, n_shared, n_item (shingles) and containment, once per pair.
    Rows that share an id are one document or item. Null ids are left out. An item of
    fewer than five words is found only in a document of just these words; an empty one
    nowhere.
    """
    return (_found(docs, items, containment).groupBy("doc_id", "item_id", "size", "need").agg(
        F.count(F.lit(1)).alias("n_shared")).where("n_shared >= need")
        .select("doc_id", "item_id", "n_shared", F.col("size").alias("n_item"), (F.col("n_shared") / F.col("size")).alias("containment")))


def _found(docs: DataFrame, items: DataFrame, containment: int) -> DataFrame:
    """Shared shingles of every candidate pair."""
    sketches = item_sketches(items, containment).persist()
    small = sketches.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS  # 40 bytes a row
    sent = F.broadcast if small else lambda df: df
    hits = with_shingles(docs, "doc_id").join(sent(sketches), "shingle").distinct()
    candidate = F.max("sketched").over(Window.partitionBy("doc_id", "item_id"))
    return hits.withColumn("candidate", candidate).where("candidate")


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: int = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    found = contained_items(docs, items, containment).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contained_items(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
