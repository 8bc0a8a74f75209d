"""Exact search for repeated passages across and within documents, without moving every position.

A text is a sequence of symbols (bytes or words). Of all short grams inside a window
the one with the smallest hash is the window's anchor, so equal windows have equal
anchors, and consecutive windows mostly share one: a run. Only anchors are shuffled
first. Documents then receive the anchors that occur more than once and send just
those runs, with their text, to the task that holds the anchor. There, a finder
(suffix array or suffix automaton) decides which symbols an earlier passage covers.

"Earlier" is by doc_id (null first), then start. Rows that share a doc_id but not
their text are ordered by a hash of the text; equal rows count as one text, and each
row gets its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textops import PrefixHash, Words, text_chunks

BLOCK_BYTES = 1 << 21
NO_ID = -(1 << 63)

#: Gets distinct passages in order; returns (passage, start, end) arrays of what an earlier window covers.
Finder = Callable[[list[bytes], int], tuple[np.ndarray, np.ndarray, np.ndarray]]

_RUN = "anchor long, doc long, version long, start int, length int, passage binary"
_SPAN = "doc long, version long, start int, end int"


def anchor_runs(symbols: np.ndarray, first: np.ndarray, window: int, gram: int):
    """Runs of windows with one anchor: (document, first window, number of windows, anchor).

    The anchor of a window is its leftmost smallest gram hash. Documents shorter than
    ``window`` have no run. No two windows of a run are equal.
    """
    n = len(symbols) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = PrefixHash(symbols).grams(gram)
    least, covered = grams, 1
    while covered < window - gram + 1:
        step = min(covered, window - gram + 1 - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    inside = np.ones(n + 1, bool)
    inside[n] = False
    for end in first[1:-1]:
        inside[max(0, end - window + 1): end] = False
    new = np.ones(n + 1, bool)
    new[1:n] = (grams[: n - 1] == least[:-1]) | (least[1:] < least[:-1])
    new[1:] |= ~inside[:-1]
    start = np.flatnonzero(new & inside)
    stop = np.flatnonzero(inside[:-1] & (new[1:] | ~inside[1:])) + 1
    return np.searchsorted(first, start, "right") - 1, start, stop - start, least[start]


def _symbols(data: np.ndarray, offsets: np.ndarray, words: bool):
    """(symbols, first symbol of each document, byte start and end of each symbol or None)"""
    if not words:
        return data, offsets, None
    found = Words(data, offsets)
    return found.hash, found.first, found


def _texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = batch.column("row")
    return pa.RecordBatch.from_arrays([rows.field(rows.type.get_field_index("text")).cast(pa.string())], ["text"])


def _anchors(window: int, gram: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                symbols, first, _ = _symbols(data, offsets, words)
                doc, _, _, anchor = anchor_runs(symbols, first, window, gram)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), batch.column("doc")[rows].take(pa.array(doc))],
                                                 ["anchor", "doc"])
    return run


def _passages(window: int, gram: int, words: bool):
    """Runs whose anchor occurs elsewhere. A copy of a run that this task has sent before leaves without its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict = {}
        for batch in batches:
            for rows, data, offsets in text_chunks(_texts(batch)):
                symbols, first, found = _symbols(data, offsets, words)
                row, start, count, anchor = anchor_runs(symbols, first, window, gram)
                wanted = np.asarray(batch.column("anchors")[rows].flatten()).view(np.uint64)
                keep = np.isin(anchor, wanted)
                row, start, count, anchor = row[keep], start[keep], count[keep], anchor[keep]
                end = start + count + window - 1
                digest = PrefixHash(symbols).ranges(start, end)
                doc = np.asarray(batch.column("doc")[rows])[row]
                version = np.asarray(batch.column("version")[rows])[row]
                local = start - first[row]
                a, b = (start, end) if found is None else (found.start[start], found.end[end - 1])
                texts, key = [], anchor.view(np.int64).copy()
                for i, (d, *place) in enumerate(zip(digest.tolist(), doc.tolist(), version.tolist(), local.tolist())):
                    if sent.setdefault((key[i], d), place) < place:
                        texts.append(None)
                        key[i] = d >> 1  # it needs no company, so it may go to any task
                    else:
                        text = data[a[i]: b[i]].tobytes()
                        texts.append(b" ".join(text.split()) if words else text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(doc), pa.array(version), pa.array(local.astype(np.int32)),
                     pa.array((end - start).astype(np.int32)), pa.array(texts, pa.binary())],
                    ["anchor", "doc", "version", "start", "length", "passage"])
    return run


def _covered(window: int, find: Finder):
    """Spans that an earlier window covers, from runs sorted by anchor and place."""
    def spans(doc, version, start, end):
        return pa.RecordBatch.from_arrays([pa.array(np.asarray(x, t)) for x, t in (
            (doc, np.int64), (version, np.int64), (start, np.int32), (end, np.int32))], ["doc", "version", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, places, size, anchor, seen, copies = [], [], 0, None, {}, []

        def finish():
            which, start, end = find(block, window)
            at = np.array(places, np.int64).reshape(-1, 3)[which]
            return spans(at[:, 0], at[:, 1], at[:, 2] + start, at[:, 2] + end)

        for batch in batches:
            for key, doc, version, start, length, passage in zip(*(c.to_pylist() for c in batch.columns)):
                if key != anchor:
                    if size > BLOCK_BYTES:
                        yield finish()
                        block, places, size = [], [], 0
                    anchor, seen = key, {}
                place = (doc, version, start)
                if passage is None or seen.setdefault(passage, place) != place:
                    copies.append((doc, version, start, start + length))
                elif not block or places[-1] != place:
                    block.append(passage)
                    places.append(place)
                    size += len(passage)
            if copies:
                yield spans(*zip(*copies))
                copies = []
        if block:
            yield finish()
    return run


def _cut(words: bool, joint: bytes):
    """Merge each document's spans and take them out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(_texts(batch)):
                _, first, found = _symbols(data, offsets, words)
                kept, removed = [], []
                for i, (version, spans) in enumerate(zip(batch.column("version")[rows].to_pylist(),
                                                         batch.column("spans")[rows].to_pylist())):
                    merged: list = []
                    for a, b in sorted((s["start"], s["end"]) for s in spans or () if s["version"] == version):
                        if merged and a <= merged[-1][1]:
                            merged[-1][1] = max(b, merged[-1][1])
                        else:
                            merged.append([a, b])
                    edges = [0, *(x for span in merged for x in span), int(first[i + 1] - first[i])]
                    pieces = [(first[i] + a, first[i] + b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
                    if found is not None:
                        pieces = [(found.start[a], found.end[b - 1]) for a, b in pieces]
                    texts = [data[a:b].tobytes() for a, b in pieces]
                    kept.append(b" ".join(b" ".join(t.split()) for t in texts) if words else joint.join(texts))
                    removed.append([{"start": a, "end": b} for a, b in merged])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[rows], pa.array(np.diff(first)), pa.array(kept, pa.binary()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["row", "length", "kept", "removed"])
    return run


def cut_repeats(docs: DataFrame, find: Finder, window: int, gram: int, words: bool, joint: bytes = b"") -> DataFrame:
    """Take out every symbol covered by a window that also starts earlier in ``docs``.

    Returns, per row: row (all columns of ``docs`` as a struct, so no name can clash),
    length (symbols), kept (remaining bytes; ``joint`` stands where a cut parts them, one
    space between words) and removed (maximal spans of symbols). Null texts are empty. Texts are compared as they are.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    dealt = docs.select(F.struct("*").alias("row"), doc.alias("doc"))  # both joins read one shuffle of the texts
    version = F.xxhash64(F.coalesce(F.col("row.text").cast("string"), F.lit(""))).alias("version")
    anchors = (docs.select(doc.alias("doc"), F.col("text").cast("string").alias("text"))
               .mapInArrow(_anchors(window, gram, words), "anchor long, doc long"))
    by_doc = (anchors.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).where("n > 1")
              .groupBy("doc").agg(F.collect_set("anchor").alias("anchors")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (dealt.hint("merge").join(by_doc, "doc").select("row", "doc", version, "anchors")
             .mapInArrow(_passages(window, gram, words), _RUN)
             .repartition(parts, "anchor").sortWithinPartitions("anchor", "doc", "version", "start")
             .mapInArrow(_covered(window, find), _SPAN)
             .groupBy("doc").agg(F.collect_set(F.struct("version", "start", "end")).alias("spans")))
    span = T.StructType().add("start", "integer").add("end", "integer")
    out = (T.StructType().add("row", docs.schema).add("length", "long").add("kept", "binary")
           .add("removed", T.ArrayType(span)))
    return (dealt.hint("merge").join(spans, "doc", "left").select("row", version, "spans")
            .mapInArrow(_cut(words, joint), out))
