"""Corpus preparation: quality rules, near-duplicates, repeated passages, benchmark leaks, packing.

Each stage works on all that the one before kept. ``run`` writes every stage's result as
Parquet below the shared checkpoint folder and reads it again, so a lost executor never
costs more than one stage.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.decontamination import drop_contaminated
from cohortspark.llm.near_duplicates import near_duplicates
from cohortspark.llm.packing import pack_documents
from cohortspark.llm.quality import quality_verdicts
from cohortspark.llm.suffix_array import remove_repeated_passages
from cohortspark.session import checkpoint, shared_dir

#: More than fifty words between single spaces never have fewer bytes.
MIN_REPEATED_BYTES = 100


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_verdicts(docs, labels).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group, and one row of each document that has an id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = checkpoint(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    first = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(first.select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeats out of the texts, leaving a space; a character that a cut splits goes with it."""
    cut = remove_repeated_passages(docs, MIN_REPEATED_BYTES, joint=b" ")
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(whole)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", drop_low_quality), ("near-duplicates", drop_near_duplicates),
          ("repeated passages", cut_repeated_passages), ("benchmark leaks", drop_benchmark_leaks), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
