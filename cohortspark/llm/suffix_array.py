"""Removal of repeated byte passages with an enhanced suffix array.

Suffixes are sorted with their common prefix lengths, and one scan with a stack walks
the tree of common-prefix intervals. An interval whose occurrences are preceded by
different bytes is a maximal repeat: its group holds all occurrences, not only
neighbours in the order. All occurrences but the earliest are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .repeats import cut_repeats
from .textops import PrefixHash

MIN_BYTES = 100
GRAM_BYTES = 24


def sorted_suffixes(texts: list[bytes], min_length: int):
    """(text buffer, suffix starts in order, common prefix with the one before).

    Holds only suffixes whose first ``min_length`` bytes occur more than once; others
    belong to no repeat. A prefix never runs past the end of its text.
    """
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    width = -(-int(lengths.max(initial=min_length)) // 8)
    data = np.frombuffer(b"".join(texts) + bytes(8 * width + 8), np.uint8)
    end = np.repeat(ends, lengths)
    starts = np.flatnonzero(np.arange(len(end)) + min_length <= end)
    head = PrefixHash(data).ranges(starts, starts + min_length)
    _, group, size = np.unique(head, return_inverse=True, return_counts=True)
    starts = starts[size[group] > 1]
    eight = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        eight |= data[k: len(data) - 7 + k].astype(np.uint64) << np.uint64(56 - 8 * k)
    keys = np.stack([eight[starts + 8 * k] for k in range(width)]) if len(starts) else np.zeros((width, 0), np.uint64)
    order = np.lexsort(keys[::-1])
    starts, keys = starts[order], keys[:, order]
    common = np.zeros(len(starts), np.int64)
    if len(starts) > 1:
        differs = keys[:, 1:] ^ keys[:, :-1]
        word = (differs != 0).argmax(axis=0)
        last = differs[word, np.arange(differs.shape[1])]
        same = sum((last < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
        common[1:] = np.where(last == 0, 8 * width, 8 * word + same)
        left = end[starts] - starts
        common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    return data, starts, common


def maximal_repeats(data: np.ndarray, starts: np.ndarray, common: np.ndarray, min_length: int,
                    text_starts: frozenset = frozenset()):
    """Scan the common-prefix intervals of sorted suffixes.

    Returns the groups, as (length, first and last place in the order) of every maximal
    repeat, and for each suffix the longest repeat in which it isn't the earliest
    occurrence (0: none).
    """
    place, lcp = starts.tolist(), common.tolist()
    before = [-1 - p if p == 0 or p in text_starts else c for p, c in zip(place, data[starts - 1].tolist())]
    groups, later = [], [0] * len(place)
    stack: list = []  # open intervals: [length, first place, earliest suffix, byte before or None if several]
    for i in range(len(place) + 1):
        length = lcp[i] if i < len(place) else 0
        node = [0, i - 1, i - 1, before[i - 1]] if i else None
        while node and stack and stack[-1][0] > length:
            top = _joined(stack.pop(), node, place, later)
            if top[3] is None:
                groups.append((top[0], top[1], i - 1))
            node = top
        if node and length >= min_length:
            if stack and stack[-1][0] == length:
                stack[-1] = _joined(stack[-1], node, place, later)
            else:
                stack.append([length, *node[1:]])
    return groups, later


def _joined(parent: list, child: list, place: list, later: list) -> list:
    """Add a child to its interval; of the two earliest occurrences, the later one is a repeat of this length."""
    length, first, early, before = parent
    if child[2] != early:
        a, b = (early, child[2]) if place[early] < place[child[2]] else (child[2], early)
        later[b], early = max(later[b], length), a
    return [length, first, early, before if before == child[3] else None]


def covered_bytes(texts: list[bytes], min_length: int):
    """What earlier occurrences cover in each text, as (text, start, end)."""
    data, starts, common = sorted_suffixes(texts, min_length)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    _, later = maximal_repeats(data, starts, common, min_length, frozenset(first.tolist()))
    later = np.array(later, np.int64)
    at, length = starts[later > 0], later[later > 0]
    text = np.searchsorted(first, at, "right") - 1
    return _merged(text, at - first[text], at - first[text] + length)


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Join overlapping spans of the same text."""
    order = np.lexsort((start, text))
    text, start, end = text[order], start[order], end[order]
    wide = np.int64(1 << 40)
    reach = np.maximum.accumulate(text * wide + end)
    new = np.ones(len(text), bool)
    new[1:] = text[1:] * wide + start[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text)) - 1 if len(text) else first
    return text[first], start[first], (reach[last] - text[first] * wide)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES, joint: bytes = b"") -> DataFrame:
    """Take out every byte covered by a string of ``min_bytes`` bytes that also starts earlier.

    See ``cut_repeats`` for the columns and for nulls and repeated rows. Texts are
    UTF-8; a cut may fall inside a character.
    """
    return cut_repeats(docs, covered_bytes, min_bytes, min(GRAM_BYTES, min_bytes), words=False, joint=joint)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many bytes repeat an earlier 100-byte string, and the digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("row.doc_id", F.col("length").alias("n_bytes"),
                      F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
