"""A compact n-gram trie: Elias-Fano pointers and quantised probabilities.

Level 1 holds words, level 2 the words that follow them, level 3 the words that
follow those pairs. Each node's successors are a range given by two monotone pointers.
Level 3 doesn't store word numbers but a word's place among the successors of the word
before it, a much smaller number, and is searched by it.
"""

from __future__ import annotations

import numpy as np

_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_SELECT = np.array([[([k for k in range(8) if b >> k & 1] + [0] * 8)[j] for j in range(8)] for b in range(256)], np.uint8)
_STEP = 2000.0  # quantisation steps per factor of ten


class EliasFano:
    """A non-decreasing sequence in about 2 + log2(largest / count) bits a number, plus one for the directory."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.low_bits, self.low, self.high, self.ones = low_bits, low, high, ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1])
        width = max(0, (top // n).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width)) & 1
        low = np.concatenate([np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        unary = np.zeros(-(-((top >> width) + n + 1) // 64) * 64, np.uint8)
        unary[(values >> width) + np.arange(n)] = 1
        high = np.packbits(unary, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(unary.reshape(-1, 64).sum(axis=1, dtype=np.int64))])[:-1].astype(np.uint32)
        return cls(width, low, high, ones)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right") - 1
        rest, at = i - self.ones[word].astype(np.int64), word * 8
        for _ in range(7):
            count = _POPCOUNT[self.high[at]]
            on = rest >= count
            rest, at = rest - count * on, at + on
        high = at * 8 + _SELECT[self.high[at], np.minimum(rest, 7)] - i
        bit = i * self.low_bits
        low = sum(self.low[(bit >> 3) + k].astype(np.int64) << 8 * k for k in range(6)) >> (bit & 7)
        return (high << self.low_bits) | (low & ((1 << self.low_bits) - 1))


def _quantise(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-30)) * _STEP), 0, 65535).astype(np.uint16)


def _value(q: np.ndarray) -> np.ndarray:
    return 10.0 ** (q / -_STEP)


class NgramTrie:
    """Probabilities of words after up to two others, each context adding its counts to what a shorter one expects."""

    def __init__(self, arrays: dict[str, np.ndarray], widths: tuple[int, int]):
        self.a, self.widths = arrays, widths
        self.pointers2 = EliasFano(widths[0], arrays["low2"], arrays["high2"], arrays["ones2"])
        self.pointers3 = EliasFano(widths[1], arrays["low3"], arrays["high3"], arrays["ones3"])

    @classmethod
    def build(cls, words, counts, pairs, pair_counts, triples, triple_counts, prior: float = 5.0) -> NgramTrie:
        """The shorter context weighs as much as ``prior`` occurrences, so a trie of some n-grams scores them as one of all.

        ``words``: sorted hashes. ``pairs``: sorted word << 32 | next word. ``triples``: sorted pair place << 32 | relative place.
        """
        first, pair = (pairs >> 32).astype(np.int64), (triples >> 32).astype(np.int64)
        share2 = pair_counts / (counts[first] + prior)
        share3 = triple_counts / (pair_counts[pair] + prior)
        ranges = [np.searchsorted(keys, np.arange(n + 1)) for keys, n in ((first, len(words)), (pair, len(pairs)))]
        e2, e3 = map(EliasFano.encode, ranges)
        return cls({
            "words": words, "weight1": _quantise(prior / (counts + prior)),
            "low2": e2.low, "high2": e2.high, "ones2": e2.ones, "next2": (pairs & 0xFFFFFFFF).astype(np.uint32),
            "share2": _quantise(share2), "weight2": _quantise(prior / (pair_counts + prior)),
            "low3": e3.low, "high3": e3.high, "ones3": e3.ones, "next3": (triples & 0xFFFFFFFF).astype(np.uint32),
            "share3": _quantise(share3)}, (e2.low_bits, e3.low_bits))

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 if it isn't held."""
        return find(self.a["words"], hashes)

    @staticmethod
    def _successor(pointers: EliasFano, following: np.ndarray, node: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Place of ``wanted`` among the successors of ``node``, or -1; -1 in either stays -1."""
        out = np.full(len(node), -1, np.int64)
        known = np.flatnonzero((node >= 0) & (wanted >= 0))
        if not len(known) or not len(following):
            return out
        low, high, wanted = pointers[node[known]], pointers[node[known] + 1], wanted[known]
        end = high
        while (low < high).any():
            middle = (low + high) >> 1
            less = following[np.minimum(middle, len(following) - 1)] < wanted
            low, high = np.where(less & (low < high), middle + 1, low), np.where(less, high, middle)
        hit = (low < end) & (following[np.minimum(low, len(following) - 1)] == wanted)
        out[known[hit]] = low[hit]
        return out

    def pairs(self, ids: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the place of the pair that it ends, and that place relative to the word before."""
        before = np.concatenate([[-1], ids[:-1]]) if len(ids) else ids
        before = np.where(new, -1, before)
        pair = self._successor(self.pointers2, self.a["next2"], before, ids)
        relative = np.full(len(pair), -1, np.int64)
        found = pair >= 0
        relative[found] = pair[found] - self.pointers2[before[found]]
        return pair, relative

    def probabilities(self, hashes: np.ndarray, new: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Probability of each word after those before it. ``new`` marks first words, ``base`` is the word's own probability."""
        ids = self.word_ids(hashes)
        pair, relative = self.pairs(ids, new)
        shift = lambda x: np.where(new, -1, np.concatenate([[-1], x[:-1]])) if len(x) else x
        word_before, pair_before = shift(ids), shift(pair)
        triple = self._successor(self.pointers3, self.a["next3"], pair_before, relative)
        p = base.copy()
        for context, node, weight, share in ((word_before, pair, "weight1", "share2"), (pair_before, triple, "weight2", "share3")):
            known, hit = context >= 0, node >= 0
            p[known] *= _value(self.a[weight][context[known]])
            p[hit] += _value(self.a[share][node[hit]])
        return p


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key, -1 if absent."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1, np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, -1)
