"""Language-model scores of whole texts.

Every word, pair and triple of the training texts is counted, however rare. The counts grow
with the corpus and are never gathered in one place: documents are dealt into blocks, each
block sends its distinct n-grams to shards by ranges of their hash, and each shard answers
with their totals over all blocks. From these a block builds the n-gram trie of just its own
texts. An n-gram leaves a block once, so common ones load no shard more than others.

Words are known by 62 bits of hash. Pairs and triples, of which there are far more, are known
by as many bits as the corpus needs for fewer than one in 20,000 to be taken for another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from .ngram_trie import NgramTrie, find
from .textops import Words, mix, text_chunks

BLOCK_BYTES = 6 << 20
SPARE_BITS = 14
END = mix(np.array([1], np.uint64))[0]


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes with one end after each document, first token of each document)"""
    words = Words(data, offsets, lower=True)
    first = words.first + np.arange(len(offsets))
    return np.insert(words.hash, words.first[1:], END), first


def _first_tokens(first: np.ndarray) -> np.ndarray:
    new = np.zeros(first[-1], bool)
    new[first[:-1]] = True
    return new


def _bytes(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: the high ones are mostly zero and compress well."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _ngrams(hashes: np.ndarray, new: np.ndarray, bits: int) -> list[np.ndarray]:
    """Keys of the word, pair and triple that end at each token; the lowest two bits tell the length, 0 is none.

    Keys of words have 64 bits, longer ones ``bits``.
    """
    three, out = np.uint64(3), [hashes]
    for _ in range(2):
        longer = np.zeros(len(hashes), np.uint64)
        longer[1:] = mix(out[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
        longer[new] = 0
        longer[1:][out[-1][:-1] == 0] = 0
        out.append(longer)
    return [np.where(k == 0, k, k >> np.uint64(64 - size) & ~three | np.uint64(n)) for n, (k, size) in enumerate(zip(out, (64, bits, bits)), 1)]


def _block_tokens(docs: pa.Table, bits: int):
    """Rows, first tokens, hashes and n-gram keys of each chunk."""
    for batch in docs.to_batches():
        for rows, data, offsets in text_chunks(batch):
            hashes, first = tokens(data, offsets)
            yield batch.slice(rows.start, rows.stop - rows.start), first, hashes, _ngrams(hashes, _first_tokens(first), bits)


def _sent(shards: int, bits: int):
    """A block's distinct n-grams with their counts in its training texts, cut by ranges of the key: one row for each shard."""
    def run(docs: pa.Table) -> pa.Table:
        found = {"words": [], "longer": []}
        for batch, first, _, ngrams in _block_tokens(docs, bits):
            trains = np.repeat(batch.column("trains").to_numpy(zero_copy_only=False), np.diff(first)).astype(np.int64)
            for kind, keys in zip(("words", "longer", "longer"), ngrams):
                found[kind].append(_summed(keys, trains))
        columns = {"block": pa.array([docs.column("block")[0].as_py()] * shards, pa.int64()), "shard": pa.array(range(shards), pa.int64())}
        for kind, size in (("words", 64), ("longer", bits)):
            keys, counts = _summed(*map(np.concatenate, zip(*found.pop(kind))))
            cut = [*np.searchsorted(keys, np.array([(k << size) // shards for k in range(shards)], np.uint64)), len(keys)]
            parts = list(zip(cut[:-1], cut[1:]))
            columns[kind] = pa.array([_bytes(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary())
            columns[f"{kind}_counts"] = pa.array([_bytes(counts[a:b]) for a, b in parts], pa.binary())
        return pa.table(columns)
    return run


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[start], np.add.reduceat(counts[order], start) if len(keys) else counts


def _answered(sent: pa.Table) -> pa.Table:
    """Totals over all blocks for the n-grams that each block sent, in its order, and the shard's number of words to each block."""
    columns = {"block": sent.column("block"), "shard": sent.column("shard")}
    for kind in ("words", "longer"):
        asked = [np.cumsum(_numbers(x.as_py()), dtype=np.uint64) for x in sent.column(kind)]
        counts = np.concatenate([_numbers(x.as_py()) for x in sent.column(f"{kind}_counts")]).astype(np.int64)
        keys, totals = _summed(np.concatenate(asked), counts)
        if kind == "words":
            columns |= {name: pa.array([int(n)] * len(asked), pa.int64()) for name, n in (("tokens", totals.sum()), ("distinct", (totals > 0).sum()))}
        columns[kind] = pa.array([_bytes(totals[np.searchsorted(keys, k)]) for k in asked], pa.binary())
    return pa.table(columns)


def block_trie(hashes: np.ndarray, new: np.ndarray, counts: list[np.ndarray]) -> NgramTrie:
    """The trie of all n-grams in some texts, given the training count of the word, pair and triple that end at each token."""
    def distinct(keys, n):
        keys, at = np.unique(keys[n > 0], return_index=True)
        return keys, n[n > 0][at]

    words, empty = distinct(hashes, counts[0]), np.zeros(0, np.int64)
    ids = find(words[0], hashes)
    pairs = distinct(np.concatenate([[0], ids[:-1]]) << 32 | ids, counts[1])
    pair, relative = NgramTrie.build(*words, *pairs, empty, empty).pairs(ids, new)
    return NgramTrie.build(*words, *pairs, *distinct(np.concatenate([[0], pair[:-1]]) << 32 | relative, counts[2]))


def _scored(bits: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        total, distinct = (sum(answers.column(c).to_pylist()) for c in ("tokens", "distinct"))
        # Each chunk's distinct keys, in order, and the place of each token's key among them
        chunks = [(*chunk, [np.unique(k, return_inverse=True) for k in ngrams]) for *chunk, ngrams in _block_tokens(docs, bits)]
        known = []
        for kind, sizes in (("words", slice(0, 1)), ("longer", slice(1, 3))):
            keys = np.unique(np.concatenate([own for *_, ngrams in chunks for own, _ in ngrams[sizes]]))
            known += [(keys, np.concatenate([_numbers(x.as_py()) for x in answers.column(kind)]).astype(np.int64))] * (sizes.stop - sizes.start)
        out = []
        for batch, first, hashes, ngrams in chunks:
            new = _first_tokens(first)
            counts = [np.where(own == 0, 0, totals[np.searchsorted(keys, own)])[at] for (own, at), (keys, totals) in zip(ngrams, known)]
            base = (counts[0] + 1) / (total + distinct + 1)
            p = block_trie(hashes, new, counts).probabilities(hashes, new, base)
            row = batch.column("row")
            out.append(pa.table({
                "row": row.cast(pa.struct([field.with_nullable(True) for field in row.type])), "n_tokens": np.diff(first),
                "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), first[:-1]), "train_tokens": np.full(len(row), total),
                "base_score": np.add.reduceat(np.log10(base), first[:-1]), "score": np.add.reduceat(np.log10(p), first[:-1])}))
        return pa.concat_tables(out)
    return run


def score_texts(docs: DataFrame, training: Column, keep: list[str]) -> DataFrame:
    """Score every text of ``docs`` with a model of those for which ``training`` holds.

    Words are split at ASCII white space and lower-cased (A-Z); each text ends with one
    more token. Null and empty texts are that token alone; a table without rows gives none.
    Returns the columns ``keep`` of ``docs`` as struct ``row``, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (log10 probability from single words with
    one added to each count) and score (log10 probability from up to two words of context).

    Both uses of the dealt texts are in one plan, so that Spark shuffles them once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text) + 1), F.lit(0))).first()[0]
    blocks, bits = size // BLOCK_BYTES + 1, min(64, size.bit_length() + SPARE_BITS)
    dealt = docs.select(F.struct(*keep).alias("row"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("trains"),
                        F.pmod(F.xxhash64(*keep, text), F.lit(blocks)).alias("block"))
    sent = dealt.groupBy("block").applyInArrow(
        _sent(2 * blocks, bits), "block long, shard long, words binary, words_counts binary, longer binary, longer_counts binary")
    answers = sent.groupBy("shard").applyInArrow(
        _answered, "block long, shard long, tokens long, distinct long, words binary, longer binary")
    kind = dealt.schema["row"].dataType.simpleString()
    return checkpoint(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scored(bits), f"row {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a seventh of them, picked by the checksum of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"), ["doc_id", "held_out"]).select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
