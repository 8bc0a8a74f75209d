"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Texts arrive in batches. A batch's distinct lines are hashed, those that the runs have
settled already are taken out by a merge anti-join, and the rest is written as a sorted
run of its own. Once ``FANOUT`` runs of one level stand side by side, they are compacted
into one run of the next level. So a line that a third of all documents hold is written a
few times, not once per batch, and the number of runs grows with the logarithm of the batches.

A run is a folder named after the batches it covers. It counts once Spark has marked it as
complete, and a wider run stands for the ones inside, so a job that breaks off can be repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 8
FANOUT = 4
NO_ID = -(1 << 63)

_KEY = ["line", "check"]
_BLANK = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Lines by hash in the folder ``path``: in how many documents they are and the largest id among these."""

    def __init__(self, spark: SparkSession, path: str, min_docs: int = MIN_DOCS):
        self.spark, self.path, self.min_docs = spark, path.rstrip("/"), min_docs

    def runs(self) -> list[tuple[int, int, str]]:
        """(first batch, last batch, folder) of the widest complete runs, in order."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        done = [x.getPath().getParent().getName() for x in files.globStatus(context._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS"))]
        found: list = []
        for first, last, name in sorted(((int(a), int(b), x) for x in done for a, b, _ in [x.split("-")]), key=lambda r: (r[0], -r[1])):
            if not found or first > found[-1][1]:
                found.append((first, last, f"{self.path}/{name}"))
        return found

    def _write(self, first: int, last: int, lines: DataFrame) -> None:
        lines.sortWithinPartitions(*_KEY).write.parquet(f"{self.path}/{first}-{last}-{uuid.uuid4().hex}")

    def _read(self, runs: list) -> DataFrame:
        return self.spark.read.parquet(*(folder for *_, folder in runs))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (line, check, doc): what isn't settled becomes a run, and full levels are compacted.

        A line is settled once a run counts enough documents and none of the batch has a larger id.
        """
        # The first sum spreads a frequent line over many tasks, the second has few rows of it left.
        new = lines.groupBy(*_KEY, "doc").agg(F.lit(1).alias("one")).groupBy(*_KEY).agg(F.count("one").alias("docs"), F.max("doc").alias("last"))
        runs = self.runs()
        if runs:
            settled = self._read(runs).where(F.col("docs") >= self.min_docs).groupBy(*_KEY).agg(F.max("last").alias("top"))
            new = new.join(settled.hint("merge"), [*(new[k] == settled[k] for k in _KEY), F.col("last") <= F.col("top")], "left_anti")
        batch = runs[-1][1] + 1 if runs else 0
        self._write(batch, batch, new)
        while True:
            runs = self.runs()
            width = runs[-1][1] - runs[-1][0] + 1
            level = [r for r in runs if r[1] - r[0] + 1 == width]
            if len(level) < FANOUT:
                return
            self._write(level[0][0], level[-1][1], self._merged(level))

    def _merged(self, runs: list) -> DataFrame:
        return self._read(runs).groupBy(*_KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def frequent(self) -> DataFrame:
        """(line, check, last) of the lines found in enough documents."""
        return self._merged(self.runs()).where(F.col("docs") >= self.min_docs).select(*_KEY, "last")


def _hashed_lines(lines: Column, min_chars: int) -> Column:
    """Place and 96 bits of hash of each line that is long enough, without outer white space and in lower case (A-Z)."""
    keys = F.transform(lines, lambda x, i: F.struct(i.alias("place"), F.btrim(x, F.lit(_BLANK)).alias("key")))
    long = F.filter(keys, lambda x: F.char_length(x["key"]) >= min_chars)
    folded = F.transform(long, lambda x: F.struct(x["place"].alias("place"), F.translate(x["key"], _UPPER, _LOWER).alias("key")))
    return F.transform(folded, lambda x: F.struct(x["place"].alias("place"), F.xxhash64(x["key"]).alias("line"), F.hash(x["key"]).alias("check")))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines but those at the ascending places ``dropped``, cut out in stretches."""
    def stretch(i):
        start = F.coalesce(F.get(dropped, i - 1) + 1, F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(dropped, i), F.size(lines)) - start)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """Take lines found in ``min_docs`` documents or more out of all but the one with the largest doc_id.

    ``docs`` has doc_id and text. Lines are compared without outer white space and in lower
    case (A-Z); shorter ones than ``min_chars`` characters stay. Returns, per row, row (all
    columns of ``docs`` as a struct, so no name can clash), n_lines, n_dropped and kept (the
    other lines, joined by line breaks). A null or empty text is one empty line. Rows that
    share a doc_id are one document; those without an id are one, below all others. Ids are
    dealt into ``batches`` ranges, the largest first.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/lines-{uuid.uuid4().hex}"
    doc, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.coalesce(F.col("text").cast("string"), F.lit(""))
    edges = docs.agg(F.percentile_approx(doc, [k / batches for k in range(1, batches)])).first()[0] or []
    batch = reduce(lambda n, edge: n - (doc > edge).cast("int"), sorted(set(edges)), F.lit(len(set(edges))))
    found = docs.select(doc.alias("doc"), F.xxhash64(text).alias("version"), batch.alias("batch"),
                        F.inline(_hashed_lines(F.split(text, "\n"), min_chars)))
    found.write.partitionBy("batch").parquet(f"{folder}/lines")
    found = spark.read.schema(found.schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for k in range(len(set(edges)) + 1):
        runs.add(found.where(F.col("batch") == k))
    again = found.join(runs.frequent(), _KEY).where("doc <> last")
    dropped = again.groupBy("doc", "version").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), F.xxhash64(text).alias("version"))
    lines = F.split(F.coalesce(F.col("row.text").cast("string"), F.lit("")), "\n")
    return rows.join(dropped, ["doc", "version"], "left").select(
        "row", F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce(F.col("row.text").cast("string"), F.lit("")))
        .otherwise(F.array_join(_without(lines, F.col("dropped")), "\n")).alias("kept"))


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many of them went, and the digest of the rest."""
    cut = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
