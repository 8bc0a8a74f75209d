"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes adds or takes away texts: an insert is +1, a delete -1, a revision
both. Only the changed texts are tokenised, and a batch is stored as its signed sums, a
few rows. Totals are the sums over all committed batches.

A batch counts once it has a commit file, which names the folder of its sums. The file
appears complete or not at all, and only if there is none, so a batch that is sent again, or
twice at once, or after a job broke off, counts once.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _count_tokens(rank_files: dict[str, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encodings, sums = {}, {}
        for batch in batches:
            for sign, source, lang, name, text in zip(*(batch.column(c).to_pylist() for c in ("sign", *GROUP, "text"))):
                if name not in encodings:
                    ranks = {base64.b64decode(k): int(n) for k, n in map(bytes.split, rank_files[name].splitlines())}
                    encodings[name] = tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
                total = sums.setdefault((source, lang, name), [0, 0])
                total[0] += sign
                total[1] += sign * len(encodings[name].encode_ordinary(text or ""))
        rows = [(*key, *total) for key, total in sums.items()]
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         [*GROUP, "documents", "tokens"])
    return run


class TokenRollup:
    """Totals in the folder ``path`` on a file system that all executors reach.

    ``rank_files`` maps each tokenizer version to its file of base-64 tokens and ranks.
    """

    def __init__(self, spark: SparkSession, path: str, rank_files: dict[str, str]):
        self.spark, self.path, self.ranks = spark, path.rstrip("/"), {}
        for name, file in rank_files.items():
            with open(file, "rb") as f:
                self.ranks[name] = f.read()

    def _file(self, path: str):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of (sign, source, lang, tokenizer, text); False if it was in already.

        Null texts have no tokens but count as documents; null sources and languages are
        groups of their own; rows without a sign or with an unknown tokenizer are an error.
        """
        # Spark skips files whose names start with a dot or an underscore, so ids never stand first.
        files, commit = self._file(f"{self.path}/commits/batch-{quote(batch_id, safe='')}")
        if files.exists(commit):
            return False
        sums = changes.select(F.col("sign").cast("int").alias("sign"), *(F.col(c).cast("string").alias(c) for c in (*GROUP, "text")))
        folder = uuid.uuid4().hex
        (sums.mapInArrow(_count_tokens(self.ranks), _SUMS).groupBy(*GROUP)
         .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
         .write.parquet(f"{self.path}/sums/{folder}"))
        waiting = self._file(f"{self.path}/waiting/{folder}")[1]
        out = files.create(waiting, False)
        out.write(bytearray(folder.encode()))
        out.close()
        files.mkdirs(commit.getParent())
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        names = hadoop.FileContext.getFileContext(files.makeQualified(commit).toUri(), context._jsc.hadoopConfiguration())
        try:
            names.rename(files.makeQualified(waiting), files.makeQualified(commit), context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError:
            if files.exists(commit):
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens over all committed batches; groups without documents are left out."""
        files, commits = self._file(f"{self.path}/commits")
        if not files.exists(commits):
            return self.spark.createDataFrame([], _SUMS)
        folders = [r["value"] for r in self.spark.read.text(f"{self.path}/commits").collect()]
        sums = self.spark.read.schema(_SUMS).parquet(*(f"{self.path}/sums/{x}" for x in folders))
        return sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            "documents <> 0 or tokens <> 0")
