"""Ranked lexical search of a set of short items over all documents, without an index.

The terms of all items make one Aho-Corasick automaton. Every term is guarded by a space
on both sides and every run of other characters in a text becomes spaces, so only whole
terms match. The automaton is broadcast and reads each text once; what it puts out is a
term's number, which leads to the items that hold the term. Two scans are made: one counts
documents and terms, the other scores and keeps each task's best documents of every item.

Items are bounded per automaton: more text than ``BLOCK_BYTES`` is searched in several blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .textops import text_chunks

TOP = 10
BLOCK_BYTES = 8 << 20
NO_ID = -(1 << 63)
#: A score matrix (documents, items) of one step has at most so many cells.
CELLS = 1 << 22

_SPACE = 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 else _SPACE for c in range(128)]


def folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case terms between spaces, with a space before each text and one at the end; offsets of those spaces."""
    return np.append(np.insert(_FOLD[data], offsets[:-1], _SPACE), np.uint8(_SPACE)), offsets + np.arange(len(offsets))


def term_counts(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of terms of each text."""
    starts = np.flatnonzero((text[1:] != _SPACE) & (text[:-1] == _SPACE))
    return np.diff(np.searchsorted(starts, first))


def guarded_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds each term between spaces and puts out its place in the list. One character stands for a byte."""
    automaton = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", k)
    automaton.make_automaton()
    return automaton


def occurrences(automaton: ahocorasick.Automaton, n_terms: int, text: np.ndarray, first: np.ndarray):
    """(document, term, how often) for each term of the automaton in each text, in order."""
    found = np.fromiter(chain.from_iterable(automaton.iter(text.tobytes().decode("latin-1"))), np.int64).reshape(-1, 2)
    doc = np.searchsorted(first, found[:, 0], "left") - 1  # a term may end at the next text's first space
    keys, times = np.unique(doc * n_terms + found[:, 1], return_counts=True)
    return keys // n_terms, keys % n_terms, times


def _statistics(automaton: Broadcast, n_terms: int):
    """Per task: documents with a term (key -1), all terms (key -2), and documents holding each item term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(n_terms, np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch):
                text, first = folded(data, offsets)
                counts = term_counts(text, first)
                documents, total = documents + int((counts > 0).sum()), total + int(counts.sum())
                holding += np.bincount(occurrences(automaton.value, n_terms, text, first)[1], minlength=n_terms)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holding[held], [documents, total]))],
                                         ["term", "n"])
    return run


class _Best:
    """The best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, n_items: int, top: int):
        self.top, self.item = top, np.zeros(0, np.int64)
        self.doc, self.score, self.least = self.item, self.item, np.zeros(n_items, np.int64)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        hope = score >= np.maximum(self.least[item], 1)
        item, doc, score = (np.concatenate([a, b[hope]]) for a, b in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.top]
        last = rank == self.top - 1
        self.least[item[last]] = score[order][last]
        self.item, self.doc, self.score = item[rank < self.top], doc[kept], score[kept]


def _ranked(automaton: Broadcast, weights: np.ndarray, postings: tuple[np.ndarray, np.ndarray], n_items: int,
            documents: int, total: int, top: int):
    """Each task's best documents of every item. ``postings``: first place of each term's items, and the items."""
    begin, items = postings

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(n_items, top)
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                ids = np.asarray(batch.column("doc_id")[rows])
                text, first = folded(data, offsets)
                doc, term, times = occurrences(automaton.value, len(weights), text, first)
                m = 10 + 90 * term_counts(text, first) * documents // total if total else np.zeros(len(ids), np.int64)
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m[doc]))
                for a in range(0, len(ids), step := max(1, CELLS // n_items)):
                    low, high = np.searchsorted(doc, [a, a + step])
                    size = begin[term[low:high] + 1] - begin[term[low:high]]
                    at = np.repeat(begin[term[low:high]] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    # Sums stay below 2^53 for items of up to 200,000 terms, so floating point adds them exactly.
                    cell = np.repeat(doc[low:high] - a, size) * n_items + items[at]
                    score = np.bincount(cell, np.repeat(gain[low:high], size)).astype(np.int64)
                    hit = np.flatnonzero(score)
                    best.add(hit % n_items, ids[a + hit // n_items], score[hit])
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], ["item", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """Rank all ``docs`` for a bounded list of (item_id, texts)."""
    spark, numbers, held = docs.sparkSession, {}, {}
    for i, (_, texts) in enumerate(items):
        for term in {t for text in texts for t in _FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes().split(b" ") if t}:
            held.setdefault(numbers.setdefault(term, len(numbers)), []).append(i)
    n_terms = len(numbers)
    automaton = spark.sparkContext.broadcast(guarded_automaton(list(numbers)))
    counted = docs.select("text").mapInArrow(_statistics(automaton, n_terms), "term long, n long").groupBy("term").agg(F.sum("n"))
    counts = dict(map(tuple, counted.collect())) if n_terms else {}
    documents, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(k, 0) + 1))) for k in range(n_terms)], np.int64)
    begin = np.cumsum([0, *(len(held[k]) for k in range(n_terms))])
    postings = begin, np.array([i for k in range(n_terms) for i in held[k]], np.int64)
    found = docs.mapInArrow(_ranked(automaton, weights, postings, len(items), documents, total, top) if n_terms else _nothing,
                            "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "item long, item_id long")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(F.broadcast(names), "item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def _nothing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        pass
    yield from ()


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z
    are lower-cased. A document's score sums, over the item's distinct terms, a weight that
    falls with the number of documents holding the term, times a share that grows with its
    occurrences and falls with the document's length, all in whole numbers. Returns item_id,
    rank (from 1; equal scores by ascending doc_id, null first), doc_id and score. Documents
    that score 0 aren't returned, so empty texts and tables give no rows. Repeated documents
    are ranked each. Items that share an item_id are one item; those without an id are left out.
    Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    found = []
    for k in range(blocks):
        texts: dict = {}
        for item, text in dealt.where(F.col("block") == k).select("item_id", "text").collect():
            texts.setdefault(item, []).append(text)
        found.append(_search_block(docs, sorted(texts.items()), top))
    return reduce(DataFrame.union, found)


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
