"""Packing token sequences into fixed windows by non-negative least squares.

Documents are cut into full windows and one rest. How often each rest length occurs is
all that packing needs, a table of at most ``window`` counts at any corpus size.
Combinations of two or three lengths that fill a window exactly are enumerated, least
squares finds how often to use each, the numbers are rounded to what is there, and what
remains is packed greedily, largest first. Every piece then looks up its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .textops import text_chunks

WINDOW = 2048
END_ID = 1
STEPS = 200
CACHED_WORDS = 1_000_000
ENCODE_BYTES = 4 << 20

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long"


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str):
    """The tokenizer, whether it lower-cases, and the ids of words that this Python worker has met, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
    from tokenizers import Tokenizer
    steps = json.loads(tokenizer_json).get("normalizer") or {}
    lowers = any(step["type"] == "Lowercase" for step in [steps, *steps.get("normalizers", [])] if step)
    return Tokenizer.from_str(tokenizer_json), lowers, {}


def _encode(tokenizer, known: dict, texts: list[list[bytes]]) -> None:
    """Add the ids of all new words of some texts to ``known``; the tokenizer never joins words, so each is encoded once."""
    words = set().union(*texts)
    new = [w for w in words if w not in known]
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = list(words)
    found = [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)]
    ids, end = np.fromiter(chain.from_iterable(found), "<u4").tobytes(), 0
    for word, own in zip(new, found):
        start, end = end, end + 4 * len(own)
        known[word] = ids[start:end]


def _pieces(tokenizer_json: str, window: int):
    """Token ids of each document, cut into windows; numbered within task and length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, lowers, known = _encoder(tokenizer_json)
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64).tolist()
        end_id = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, max_bytes=ENCODE_BYTES):
                texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                texts = [(t.lower() if lowers else t).split() for t in texts]  # only A-Z: the rest is the tokenizer's
                _encode(tokenizer, known, texts)
                out = []
                for doc_id, words in zip(batch.column("doc_id")[rows].to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + end_id
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        out.append((doc_id, start, length, zlib.crc32(ids[4 * start: 4 * (start + length)]), total, part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i == 5 else pa.int64()) for i, c in enumerate(zip(*out))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"])
    return run


def combinations(window: int) -> np.ndarray:
    """All pairs and triples of lengths that fill the window, as rows a >= b >= c (0: no third)."""
    b, c = np.meshgrid(np.arange(1, window // 2 + 1), np.arange(window // 3 + 1), indexing="ij")
    b, c = b.ravel(), c.ravel()
    a = window - b - c
    keep = (a >= b) & (b >= c)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative x for which using each combination x times comes closest to the histogram.

    Multiplicative steps keep x non-negative and never raise the squared error.
    """
    goal = histogram.astype(float)
    goal[0] = 0
    spread = lambda v: v[combos[:, 0]] + v[combos[:, 1]] + v[combos[:, 2]]
    pull = spread(goal)
    x = np.where(np.minimum(goal[combos[:, 0]], goal[combos[:, 1]]) > 0, 1.0, 0.0)
    x[(combos[:, 2] > 0) & (goal[combos[:, 2]] == 0)] = 0
    for _ in range(steps):
        used = sum(np.bincount(combos[:, k], x, len(goal)) for k in range(3))
        used[0] = 0
        x *= pull / np.maximum(spread(used), 1e-9)
    return x


def packing_plan(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[int, list[int]]]:
    """(times, lengths) such that every piece of the histogram is used exactly once."""
    left, plan = histogram.tolist(), []
    combos = combinations(window)
    x = repeat_counts(combos, histogram)
    for i in np.argsort(-x, kind="stable"):
        if x[i] < 0.01:
            break
        lengths = [n for n in combos[i].tolist() if n]
        times = min(left[n] // lengths.count(n) for n in lengths)
        times = min(times, max(1, round(x[i])))
        if times:
            plan.append((times, lengths))
            for n in lengths:
                left[n] -= times
    while any(left[1:]):
        room, lengths = window, []
        for n in range(window, 0, -1):
            take = min(left[n], room // n)
            lengths += [n] * take
            room -= n * take
        times = min(left[n] // lengths.count(n) for n in set(lengths))
        plan.append((times, lengths))
        for n in lengths:
            left[n] -= times
    return plan


def _placed(plan: list[tuple[int, list[int]]]):
    """Look up sequence and offset by length and rank."""
    slots, taken, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for n in lengths:
            slots.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            slot = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                [*names, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    A document is its token ids and one end id; a null or empty text is the end id alone.
    Returns one row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and
    offset (place in the sequence, without gaps). Repeated rows are packed each.
    ``tokenizer_path`` is a file of the tokenizers library that drops white space.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = checkpoint(texts.mapInArrow(_pieces(tokenizer, window), _PIECE))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = sizes.select("length", "part", before.alias("before"))
    histogram = np.zeros(window + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    ranked = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.mapInArrow(_placed(packing_plan(histogram, window)), "doc_id long, start long, length long, ids_crc32 long, "
                             "doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
