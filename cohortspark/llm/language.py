"""Language identification of mixed text, word by word.

Character trigrams of each training language give every word a score per language. The
scripts a language is written in, learned from its texts, narrow the candidates of each
word. Viterbi's algorithm then labels the words: it follows the scores but pays a penalty
for each change of language, so spans come out whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textops import Words, text_chunks

BUCKETS = 1 << 15
SWITCH_PENALTY = 8.0
SCRIPT_SHARE = 0.01
MAX_LANGUAGES = 256
LABEL_BYTES = 4 << 20  # long texts take a step per word, shared by all texts of a chunk

#: First code point of each script range and the script's name; ranges end where the next begins.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_CODES = np.array([_NAMES.index(name) for _, name in SCRIPTS])


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes at each place; white space bytes are one symbol, ASCII letters lower case."""
    x = data.astype(np.uint32)
    x = np.where((x >= 65) & (x <= 90), x + 32, x)
    x = np.where(x <= 32, 32, x)
    x = np.concatenate([[32], x, [32]]).astype(np.uint32)
    return ((x[:-2] * 0x9E3779B1 ^ x[1:-1] * 0x85EBCA77 ^ x[2:] * 0xC2B2AE3D) >> 13) & (BUCKETS - 1)


def _word_scripts(data: np.ndarray, words: Words) -> np.ndarray:
    """Script of the first character beyond punctuation of each word, by its code point."""
    lead = words.start
    b = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    high = b[lead]
    code = np.select([high < 0xC0, high < 0xE0, high < 0xF0],
                     [high, (high & 31) << 6 | b[lead + 1] & 63, (high & 15) << 12 | (b[lead + 1] & 63) << 6 | b[lead + 2] & 63], 0x20000)
    return _CODES[np.searchsorted(_STARTS, code, "right") - 1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams (kind 0) and scripts of words (kind 1) per language, summed over the task."""
    totals: dict = {}
    for batch in batches:
        for rows, data, offsets in text_chunks(batch):
            words, grams = Words(data, offsets), _grams(data)
            scripts = _word_scripts(data, words)
            for i, lang in enumerate(batch.column("lang")[rows].to_pylist()):
                gram, script = totals.setdefault(lang, (np.zeros(BUCKETS, np.int64), np.zeros(len(_NAMES), np.int64)))
                gram += np.bincount(grams[offsets[i]: offsets[i + 1]], minlength=BUCKETS)
                script += np.bincount(scripts[words.first[i]: words.first[i + 1]], minlength=len(_NAMES))
    for lang, counts in totals.items():
        for kind, c in enumerate(counts):
            key = np.flatnonzero(c)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), pa.array([kind] * len(key), pa.int32()),
                                              pa.array(key.astype(np.int32)), pa.array(c[key])], ["lang", "kind", "key", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, log probability per trigram and language, allowed scripts) from (text, lang).

    Reads every row. The model has a fixed size per language; more than ``MAX_LANGUAGES``
    distinct labels are refused, since they can't be languages.
    """
    counts = (labelled.select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null and text is not null")
              .mapInArrow(_count, "lang string, kind int, key int, n long").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    grams, scripts = np.full((BUCKETS, len(languages)), 0.5), np.zeros((len(_NAMES), len(languages)))
    if not languages:
        return languages, np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_NAMES), 0), bool)
    found = counts.toPandas()
    at = found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    for kind, table in enumerate((grams, scripts)):
        of = (found["kind"] == kind).to_numpy()
        table[found["key"].to_numpy()[of], at[of]] += found["n"].to_numpy()[of]
    return languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts >= SCRIPT_SHARE * scripts.sum(axis=0)


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label of every word, given scores (words, labels) and each document's first word.

    All documents advance together, longest first, so a step costs one array operation.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    from_best = np.zeros(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int16)
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    alive = np.searchsorted(-count, -np.arange(1, count.max(initial=0) + 1), "right")
    for step, n in enumerate(alive):
        now, at = total[:n], begin[:n] + step
        best = now.max(axis=1, keepdims=True)
        best_before[at] = now.argmax(axis=1)
        from_best[at] = now < best - penalty
        total[:n] = np.maximum(now, best - penalty) - best + scores[at]
    labels = np.zeros(len(scores), np.int16)
    current = total.argmax(axis=1).astype(np.int16)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = begin[:n] + step
        labels[at] = current[:n]
        current[:n] = np.where(from_best[at, current[:n]], best_before[at], current[:n])
    return labels


def _label(languages: list[str], grams: np.ndarray, allowed: np.ndarray):
    span = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch, max_bytes=LABEL_BYTES):
                words = Words(data, offsets)
                texts = batch.column("text")[rows].to_pylist()
                blank = [not any(map(str.isalpha, t or "")) for t in texts]
                sums = np.zeros((len(data) + 1, len(languages)))
                np.cumsum(grams[_grams(data)], axis=0, dtype=np.float64, out=sums[1:])
                scores = (sums[words.end] - sums[words.start]).astype(np.float32)
                fits = allowed[_word_scripts(data, words)]
                scores[~fits & fits.any(axis=1, keepdims=True)] -= 50
                labels = viterbi(scores, words.first) if languages else np.zeros(len(words.start), np.int16)
                size = words.end - words.start
                lang, share, spans = [], [], []
                for a, b, none in zip(words.first[:-1], words.first[1:], blank):
                    if none or a == b or not languages:
                        lang.append("und"), share.append(0.0), spans.append([])
                        continue
                    weight = np.bincount(labels[a:b], size[a:b], len(languages))
                    lang.append(languages[int(weight.argmax())])
                    share.append(float(weight.max() / weight.sum()))
                    turn = np.flatnonzero(np.diff(labels[a:b], prepend=-1))
                    spans.append([{"lang": languages[labels[a + t]], "words": n} for t, n in zip(
                        turn.tolist(), np.diff(turn, append=b - a).tolist())])
                yield pa.RecordBatch.from_arrays([batch.column("row")[rows], pa.array(lang), pa.array(share, pa.float64()),
                                                  pa.array(spans, span)], ["row", "lang_pred", "score", "spans"])
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Label the words of every text of ``docs`` with languages learned from ``labelled`` (text, lang).

    Returns the columns ``keep`` of ``docs`` as struct ``row``, lang_pred (the language with
    most text, ``und`` if the text is null or has no letter or nothing is labelled), score (its share of the text, 0
    to 1) and spans (language and number of words of each stretch).
    """
    languages, grams, allowed = train(labelled)
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_label(languages, grams, allowed),
                           f"row {kind}, lang_pred string, score double, spans array<struct<lang:string,words:int>>")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, picked by the checksum of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identify_languages(docs, docs.where("not held_out"), ["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "spans")
