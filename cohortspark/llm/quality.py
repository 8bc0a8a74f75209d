"""Quality rules: plain text statistics, then a log-likelihood ratio of hashed n-grams.

Runs of ``gram_words`` words are hashed into a fixed number of buckets. For each bucket,
the documents that hold one of its n-grams are counted, among those trusted by their
labels and in the whole corpus. A document's mean log ratio per distinct n-gram says how
much it resembles the trusted ones; below a fixed threshold it is rejected, so the verdict
never depends on a random draw. A few insults hardly move that mean, so one n-gram that
documents labelled bad hold and trusted ones avoid is enough to reject a document too.

Labels may lack a whole language or topic. An n-gram of the corpus counts only as far as
labelled documents, good or bad, hold it as often as others do, so what nobody has judged is neutral.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint

BUCKETS = 10_000
TRUSTED_DOCS = 20_000
GRAM_WORDS = 1
THRESHOLD = -0.1
#: Documents added to the found and the expected count: with few trusted documents, ratios stay near zero.
SMOOTHING = 10.0
#: Labelled documents added to those that hold a fine bucket and to those that would usually do.
UNSEEN = 0.5

#: Single n-grams are judged in finer buckets, each of them a part of one of the others.
FINE_BUCKETS = 100 * BUCKETS
AVOIDED = -2.0

_SYMBOLS = r"[#*$%&|<>]+"


def words_of(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"\s+"), "")


def _places(n: Column) -> Column:
    """0 ... n - 1"""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _grams(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words."""
    whole = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(whole, lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, size))))


def _bucket(gram: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


def judged_documents(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """(_judged, _good) of all labelled ids, or of ``limit`` good and as many bad ones picked by the hash of their id.

    A document is good if every label calls it so and none calls it toxic.
    """
    good = F.coalesce(F.col("quality") == 1, F.lit(False)) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    judged = labels.where("doc_id is not null and (quality is not null or toxic is not null)")
    judged = judged.groupBy(F.col("doc_id").alias("_judged")).agg(F.bool_and(good).alias("_good"))
    picked = [judged.where(kind).orderBy(F.xxhash64("_judged"), "_judged").limit(limit) for kind in ("_good", "not _good")]
    return picked[0].union(picked[1])


def log_ratios(docs: DataFrame, labels: DataFrame, gram_words: int = GRAM_WORDS) -> tuple[list[float], list[int]]:
    """Log ratio of found to expected trusted documents for each bucket, and the fine buckets that trusted ones avoid.

    Counted over all ``docs``. What is expected leaves out one document, the one to be
    judged, so its own words never count against it. The judged ids are bounded, so they
    can be broadcast; an avoided bucket needs several expected trusted documents, so their
    number is bounded too.
    """
    flagged = (docs.select("doc_id", words_of(F.col("text")).alias("w"))
               .join(F.broadcast(judged_documents(labels)), F.col("doc_id") == F.col("_judged"), "left")
               .withColumn("t", F.coalesce(F.col("_good"), F.lit(False)).cast("long")).withColumn("l", F.col("_judged").isNotNull().cast("long")))
    grams = (flagged.select("t", "l", F.explode(F.array_distinct("w")).alias("x")).select("t", "l", F.xxhash64("x").alias("g")) if gram_words == 1
             else flagged.select("t", "l", F.explode(F.array_distinct(_grams("w", gram_words))).alias("g")))
    fine = checkpoint(grams.groupBy(_bucket(F.col("g"), FINE_BUCKETS).alias("b")).agg(
        F.sum("t").alias("t"), F.sum("l").alias("l"), F.count(F.lit(1)).alias("r")))
    out, (trusted, judged, raw) = [0.0] * BUCKETS, fine.agg(F.sum("t"), F.sum("l"), F.sum("r")).first()
    if not trusted:
        return out, []
    usual = F.col("r") * (judged / raw)
    fine = fine.withColumn("r", F.col("r") * F.least(F.lit(1.0), (F.col("l") + UNSEEN) / (usual + UNSEEN)))
    counts = fine.groupBy(_bucket(F.col("b")).alias("b")).agg(F.sum("t").alias("t"), F.sum("r").alias("r")).collect()
    share = trusted / sum(c["r"] for c in counts)
    for c in counts:
        out[c["b"]] = round(log((c["t"] + SMOOTHING) / (max(c["r"] - 1, 0) * share + SMOOTHING)), 4)
    avoided = fine.where((F.col("l") > F.col("t")) & (F.log((F.col("t") + 1) / (F.greatest(F.col("r") - 1, F.lit(0.0)) * share + 1)) < AVOIDED))
    return out, [c["b"] for c in avoided.select("b").collect()]


def quality_verdicts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                     gram_words: int = GRAM_WORDS) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality, toxic) names the trusted documents; without any, only
    the text statistics decide. Returns row (all columns of ``docs`` as a struct, so no
    name can clash), n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, log_ratio (null without n-grams), has_avoided and kept. Null and empty texts have
    no words and fail.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ratios, avoided = log_ratios(docs, labels, gram_words)
    ratios = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S"))
    hashed = F.xxhash64 if gram_words == 1 else lambda g: g
    score = F.aggregate("g", F.lit(0.0), lambda total, g: total + F.get(ratios, _bucket(hashed(g))))
    has_avoided = F.exists("g", lambda g: _bucket(hashed(g), FINE_BUCKETS).isin(avoided)) if avoided else F.lit(False)
    staged = docs.select(F.struct("*").alias("row"), text.alias("text"), words_of(F.col("text")).alias("w"))
    staged = staged.withColumn("g", F.array_distinct("w" if gram_words == 1 else _grams("w", gram_words)))
    staged = staged.select(
        "row", F.size("w").alias("n_words"), F.length(F.array_join("w", "")).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", _SYMBOLS, ""))).alias("n_symbols"), lines.alias("lines"),
        _grams("w", 3).alias("h"), (score / F.nullif(F.size("g"), F.lit(0))).alias("log_ratio"),
        has_avoided.alias("has_avoided"))
    staged = staged.withColumn("s", F.when(F.size(F.array_distinct("h")) < F.size("h"), F.sort_array(
        F.transform("h", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    again = F.filter("s", lambda x, i: F.coalesce(x["h"] == F.get("s", i + 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("s", i - 1)["h"], F.lit(False)))
    staged = staged.withColumn("at", F.sort_array(F.transform(again, lambda x: x["i"])))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    step = lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n"))
    counts = {"n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
              "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": F.coalesce(F.aggregate("at", start, step, lambda seen: seen["n"]), F.lit(0))}
    # A filter on the result can't pass the inline, so it never repeats the work on texts.
    counted = F.struct("row", *(c.cast("long").alias(n) for n, c in counts.items()), "log_ratio", "has_avoided")
    return (staged.select(F.inline(F.array(counted)))
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("has_avoided") & F.coalesce(F.col("log_ratio") >= threshold, F.lit(False))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document, with labelled documents as the trusted set."""
    verdicts = quality_verdicts(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels")))
    return verdicts.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "log_ratio")
