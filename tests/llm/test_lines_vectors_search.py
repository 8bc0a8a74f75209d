"""Repeated lines, vector codes and lexical search against brute force on small made-up rows, odd ones included."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortspark.llm import lexical_search, line_dedup, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_lines() -> dict:
    rng = random.Random(4)
    shared = [f"a line that several texts share, number {k} É" for k in range(12)]
    texts = {}
    for i in range(60):
        lines = rng.choices(shared, k=rng.randint(0, 5)) + [f"own line number {i} of this text", "short", "", " \t"]
        rng.shuffle(lines)
        texts[i] = "\n".join(f" {x.upper() if i % 7 == 0 and x[-1:] != 'É' else x}\t" for x in lines)
    same = "exactly one shared line here\n" * 50
    return texts | {60: None, 61: "", 62: "\n\n", 63: same, 64: same, 65: same, 66: "x" * 2_000_000}


def without_repeats(texts: dict) -> dict:
    held: dict = {}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for i, t in texts.items():
        for line in set(map(key, (t or "").split("\n"))):
            held.setdefault(line, set()).add(i)
    gone = lambda i, k: len(k) >= 20 and len(held[k]) >= 3 and i != max(held[k])
    return {i: [x for x in (t or "").split("\n") if not gone(i, key(x))] for i, t in texts.items()}


@pytest.mark.parametrize("batches", [1, 3, 11])
def test_repeated_lines_stay_in_the_last_document_only(spark, batches):
    texts = made_up_lines()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, row string").repartition(3)
    got = {r["row"]["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs, batches=batches).collect()}
    want = without_repeats(texts)
    assert len(got) == len(texts)
    for i, lines in want.items():
        assert got[i]["kept"] == "\n".join(lines), i
        assert got[i]["n_lines"] == len((texts[i] or "").split("\n")) and got[i]["n_dropped"] == got[i]["n_lines"] - len(lines)


def test_lines_of_repeated_rows_and_of_rows_without_id(spark):
    line = "the same line in every text of this table"
    rows = [(1, line), (1, line), (None, line), (None, line + "\nmore")]
    docs = lambda r: spark.createDataFrame(r, "doc_id long, text string")
    assert all(r["n_dropped"] == 0 for r in line_dedup.drop_repeated_lines(docs(rows)).collect())  # two documents hold it
    got = line_dedup.drop_repeated_lines(docs([*rows, (2, line)])).collect()
    assert sorted((r["row"]["doc_id"] or 0, r["kept"]) for r in got) == [(0, ""), (0, "more"), (1, ""), (1, ""), (2, line)]
    assert line_dedup.drop_repeated_lines(docs([])).count() == 0


def test_runs_are_compacted_and_an_unfinished_one_is_ignored(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path / "runs"))
    batch = lambda k: spark.createDataFrame([(7, 7, 100 - k), (k, k, 100 - k)], "line long, check int, doc long")
    for k in range(6):
        runs.add(batch(100 + k))
    assert [(a, b) for a, b, _ in runs.runs()] == [(0, 3), (4, 4), (5, 5)]
    (tmp_path / "runs" / "6-6-broken").mkdir()  # made up: what a job that broke off leaves
    runs.add(batch(106))
    assert [(a, b) for a, b, _ in runs.runs()] == [(0, 3), (4, 4), (5, 5), (6, 6)]
    assert [tuple(r) for r in runs.frequent().collect()] == [(7, 7, 0)]
    assert spark.read.parquet(runs.runs()[-1][2]).count() == 1  # the settled line isn't written again


def lloyd(rows, n_parts, n_entries, rounds):
    """Plain Lloyd rounds in Python numbers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // n_parts
    cut = lambda v: [v[p * width: (p + 1) * width] for p in range(n_parts)]
    books = [[cut(v)[p] for _, v in kept[:n_entries]] for p in range(n_parts)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members: dict = {}
            for _, v in kept:
                members.setdefault(nearest(cut(v)[p], book)[1], []).append(cut(v)[p])
            for k, own in members.items():
                book[k] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, [nearest(x, book) for x, book in zip(cut(v), books)]) for i, v in kept], books


def test_vector_codes_equal_plain_rounds(spark):
    rng = random.Random(6)
    grid = lambda: [float(np.float32(rng.choice([-0.25, 0.0, 0.1, 0.5, 3.0]))) for _ in range(8)]  # many ties
    rows = [(i, grid(), i % 3 or None) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 7 + [None], 1), (302, [0.0] * 7 + [float("nan")], 1), (303, [float("-inf")] + [0.0] * 7, None), (304, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    coded, books = vector_codes.compress_vectors(vectors, entries=20)
    want, want_books = lloyd(rows, 4, 20, 4)
    assert books.tolist() == want_books
    got = {r["vec_id"]: r for r in coded.collect()}
    assert set(got) == {i for i, _ in want}
    for i, nearest in want:
        assert list(zip(got[i]["distance"], got[i]["code"])) == nearest


def test_large_components_stay_exact():
    parts = np.array([[1 << 30, 3]])
    assert vector_codes.distances(parts, np.array([[(1 << 30) - 1, 1], [0, 0]])).tolist() == [[5, (1 << 60) + 9]]


def test_no_vectors_no_codes(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(none)
    assert coded.count() == 0 and books.size == 0


def ranking(texts: dict, items: dict, top: int) -> set:
    split = lambda t: TERM.findall((t or "").translate(LOWER))
    terms = {i: Counter(split(t)) for i, t in texts.items()}
    n_docs, total = sum(bool(c) for c in terms.values()), sum(sum(c.values()) for c in terms.values())
    holding = Counter(t for c in terms.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in terms.items():
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(split(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_search_ranks_as_plain_scoring_does(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    rng = random.Random(8)
    words = ["Alpha", "beta", "été", "ÉTÉ", "a", "日本", "x1", "under", "gamma", "delta"]
    texts = {i: rng.choice([" ", "_", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 40))) for i in range(80)}
    texts |= {80: None, 81: "", 82: "--", 83: texts[3], 84: texts[3], 85: "beta " * 300_000, -5: texts[3]}
    items = {1: "alpha BETA beta", 2: "été 日本 nowhere", 3: "?!", 4: None, 5: "a", 6: "gamma-delta x1", 7: "x"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, item_id int").repartition(5)
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = lexical_search.search(docs, table, top=4).collect()
    assert {tuple(r) for r in got} == ranking(texts, items, 4) and len(got) == len(set(got))


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "one two")], "doc_id long, text string"), spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
    assert lexical_search.search(docs, items).count() == 1
