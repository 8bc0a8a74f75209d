"""Compression of vectors into one byte per part, with codebooks fitted by active-entry Lloyd rounds.

Components become whole numbers and each vector is cut into equal parts, each with its own
codebook. A round assigns every part to its nearest entry and moves each entry to the mean
of its parts. Most entries stop moving soon, so each part keeps its exact distance: if its
entry stayed, only the moved entries can be nearer and only those are compared; if it moved,
all entries are. Entries are moved by what parts joined and left them, so a part that stays
costs nothing there either. All sums are exact, and of equally near entries the first wins.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint, shared_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
ROWS = 4096

#: Up to this size of a component, distances of parts of 1,024 components are exact in floating point.
_EXACT = 1 << 20
_STATE = "vec_id long, label string, parts array<long>, before array<int>, code array<int>, distance array<long>"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances (parts, entries) of whole-number vectors, exact."""
    if parts.shape[1] <= 1024 and max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) <= _EXACT:
        x, y = parts.astype(float), entries.astype(float)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)).astype(np.int64)
    return np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray):
    """New (code, distance) of each part, given its old ones and which entries have moved since."""
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    if lost.any():
        every = distances(parts[lost], entries)
        code[lost] = every.argmin(axis=1)
        distance[lost] = every.min(axis=1)
    active, held = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(held):
        some = distances(parts[held], entries[active])
        least, first = some.min(axis=1), active[some.argmin(axis=1)]
        nearer = (least < distance[held]) | (least == distance[held]) & (first < code[held])
        code[held[nearer]], distance[held[nearer]] = first[nearer], least[nearer]
    return code, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), np.ascontiguousarray(matrix).reshape(-1))


def _assigned(books: np.ndarray, moved: np.ndarray):
    """One round over the state of all vectors: the old code becomes ``before``."""
    n_parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = _matrix(batch.column("parts"), n_parts * width)
                before, distance = (_matrix(batch.column(c), n_parts) for c in ("code", "distance"))
                new = [reassign(vectors[:, p * width: (p + 1) * width], books[p], moved[p], before[:, p], distance[:, p]) for p in range(n_parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), batch.column("parts"), _lists(before),
                     _lists(np.stack([c for c, _ in new], axis=1).astype(np.int32)), _lists(np.stack([d for _, d in new], axis=1))],
                    ["vec_id", "label", "parts", "before", "code", "distance"])
    return run


def _changes(n_parts: int, entries: int, width: int, first: bool):
    """What each entry gained and lost in a round: (place in all codebooks, sum). The last place of an entry counts parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((n_parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("parts"), n_parts * width)
            before, code = (_matrix(batch.column(c), n_parts) for c in ("before", "code"))
            for p in range(n_parts):
                own = np.append(vectors[:, p * width: (p + 1) * width], np.ones((len(vectors), 1), np.int64), axis=1)
                went = np.ones(len(own), bool) if first else before[:, p] != code[:, p]
                np.add.at(change[p], code[went, p], own[went])
                if not first:
                    np.subtract.at(change[p], before[went, p], own[went])
        change = change.reshape(-1)
        place = np.flatnonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(change[place])], ["place", "n"])
    return run


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, parts) of the vectors without null or non-finite components, in whole numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), scaled.alias("parts")))


def compress_vectors(vectors: DataFrame, n_parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, embedding, label) and the codebooks (part, entry, component).

    Rows whose vector is null, empty or holds a null or non-finite component are left out,
    and so are vectors of another length than the one with the smallest vec_id; that length
    must be a multiple of ``n_parts``. Codebooks start as the parts of the vectors with the
    smallest ids (null first, equal ids by content); with fewer vectors than ``entries`` they
    are smaller. Returns vec_id, label (as text), code (one entry number per part) and distance
    (squared, per part); repeated rows have a code each, an empty table has none. Components
    count in steps of 1/1024 and may reach a million. The state of a round is written below
    the shared folder, and the one before it is removed.
    """
    spark = vectors.sparkSession
    whole = _whole_vectors(vectors)
    start = [r["parts"] for r in whole.orderBy("vec_id", "parts").limit(entries).collect()]
    if not start:
        return whole.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.array().cast("array<long>").alias("distance")), np.zeros((n_parts, 0, 0), np.int64)
    length = len(start[0])
    if length % n_parts:
        raise ValueError(f"vectors of {length} components can't be cut into {n_parts} equal parts")
    whole = whole.where(F.size("parts") == length)
    if any(len(v) != length for v in start):
        start = [r["parts"] for r in whole.orderBy("vec_id", "parts").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), n_parts, -1).transpose(1, 0, 2)
    entries, width = books.shape[1:]
    sums = np.zeros((n_parts, entries, width + 1), np.int64)
    moved = np.ones((n_parts, entries), bool)
    state = whole.select("vec_id", "label", "parts", *(F.array_repeat(F.lit(0).cast(t), n_parts).alias(c) for c, t in (
        ("before", "int"), ("code", "int"), ("distance", "long"))))
    folder, old = f"{shared_dir(spark)}/vector-codes-{uuid.uuid4().hex}", None
    for k in range(rounds):
        state.mapInArrow(_assigned(books, moved), _STATE).write.parquet(f"{folder}/{k}")
        if old:
            _remove(spark, old)
        old = f"{folder}/{k}"
        state = spark.read.parquet(old)
        change = state.select("parts", "before", "code").mapInArrow(_changes(n_parts, entries, width, k == 0), "place long, n long")
        for place, n in change.groupBy("place").agg(F.sum("n")).collect():
            sums.reshape(-1)[place] += n
        used = sums[:, :, -1] > 0
        new = np.where(used[:, :, None], sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)
        moved, books = (new != books).any(axis=2), new
    coded = state.mapInArrow(_assigned(books, moved), _STATE).select("vec_id", "label", "code", "distance")
    return coded, books


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of each label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    coded = checkpoint(coded.select("vec_id", "label", F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
                                    F.aggregate("distance", F.lit(0).cast("long"), lambda n, d: n + d).alias("error")))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
