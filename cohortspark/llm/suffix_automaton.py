"""Removal of repeated word passages with suffix automata.

The corpus is its own reference, so it cannot be broadcast whole. It is dealt into
shards by passage anchor instead; each shard's automaton is built where its passages
meet. Documents stream through it in order: for every word the automaton gives the
longest passage ending there that occurred earlier, and where that reaches the limit
the passage is removed. Then the text joins the reference.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .repeats import cut_repeats

MIN_WORDS = 20
GRAM_WORDS = 6


class SuffixAutomaton:
    """All passages of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _split(self, state: int, symbol, target: int) -> int:
        """A copy of ``target`` for the passages that ``state`` reaches."""
        copy = len(self.next)
        self.next.append(self.next[target].copy())
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list) -> None:
        last = 0
        for symbol in sequence:
            target = self.next[last].get(symbol)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, symbol, target)
                continue
            new, state = len(self.next), last
            self.next.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][symbol]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, symbol, target)
            last = new

    def matches(self, sequence: list) -> list[int]:
        """For each symbol, the length of the longest known passage that ends there."""
        out, state, length = [], 0, 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
            out.append(length)
        return out


def covered_words(texts: list[bytes], min_length: int):
    """What earlier texts, or earlier parts of the same text, cover: (text, start, end)."""
    reference, found = SuffixAutomaton(), []
    for i, text in enumerate(texts):
        words = text.split(b" ")
        for end, length in enumerate(reference.matches(words), 1):
            if length >= min_length:
                if found and found[-1][0] == i and end - length <= found[-1][2]:
                    found[-1][1] = min(found[-1][1], end - length)
                    found[-1][2] = end
                else:
                    found.append([i, end - length, end])
        reference.add(words)
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def remove_repeated_word_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Take out every word covered by ``min_words`` consecutive words that also start earlier.

    See ``cut_repeats`` for the columns and for nulls and repeated rows. Words are split
    at ASCII white space and compared unchanged.
    """
    return cut_repeats(docs, covered_words, min_words, min(GRAM_WORDS, min_words), words=True)


def repeated_word_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words repeat an earlier 20-word window, and the digest of the rest."""
    cut = remove_repeated_word_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("row.doc_id", F.col("length").alias("n_words"),
                      F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                      F.sha2("kept", 256).alias("kept_sha256"))
