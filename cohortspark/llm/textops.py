"""Vectorised text helpers that run inside Arrow map functions.

A chunk of documents is one byte buffer with offsets. Words are maximal runs of
bytes other than ASCII white space, so a UTF-8 character is never cut. Hashes are
64-bit: a polynomial over the symbols, then a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a record batch into row ranges of about ``max_bytes`` of text.

    Yields (rows, bytes, offsets) with offsets starting at 0. A null text is empty;
    a text longer than ``max_bytes`` is a chunk of its own, never cut.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield slice(first, last), data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class PrefixHash:
    """Hashes of any ranges of one symbol array, each from two look-ups."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(20, int(len(symbols) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[: len(symbols)], out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` symbols."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])


class Words:
    """The words of a chunk: byte ranges, hashes and the first word of each document."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        solid = ~_IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], solid[:-1]]) if len(data) else solid
        after = np.concatenate([solid[1:], [False]]) if len(data) else solid
        self.start = np.flatnonzero(solid & (~before | edge[:-1]))
        self.end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = PrefixHash(_LOWER[data] if lower else data).ranges(self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def rows_of(first: np.ndarray) -> np.ndarray:
    """Row number of every item, given the first item of each row and the total."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document: (hashes, first hash of each document).

    A document with fewer words than ``size`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    prefix, counts = PrefixHash(words.hash), words.counts()
    row = rows_of(words.first)
    at = np.arange(len(row))
    end = words.first[1:][row]
    keep = (at + size <= end) | (at == words.first[:-1][row])
    at, row = at[keep], row[keep]
    found = prefix.ranges(at, np.minimum(at + size, end[keep]))
    edges = np.searchsorted(row, np.arange(len(counts) + 1))
    for a, b in zip(edges[:-1], edges[1:]):
        found[a:b].sort()
    fresh = np.ones(len(row), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    found, row = found[fresh], row[fresh]
    return found, np.searchsorted(row, np.arange(len(counts) + 1))
