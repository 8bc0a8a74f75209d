"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortspark.llm import chat, decontamination, language, lm_scoring, near_duplicates, packing, quality, suffix_array
from cohortspark.llm import suffix_automaton
from cohortspark.llm.ngram_trie import EliasFano
from cohortspark.llm.token_rollup import TokenRollup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, row string, kept boolean"


def made_up_texts() -> dict:
    """Random words with copies, near copies, shared passages, repeated lines and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: text(rng.randint(5, 200)) for i in range(30)}
    passage = text(60)
    for i in range(30, 36):
        texts[i] = f"{text(20)}\n{passage}  {text(i)}"
    texts[36] = texts[35].upper()
    texts[37] = texts[3]
    near = texts[34].split()
    near[5] = "changed"
    texts[38] = " ".join(near)
    return texts | {39: None, 40: "", 41: " \n\t", 42: "one", 43: "same line here\n" * 60, 44: "a" * 1500, 45: "日本 語 " * 50}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "clash", True) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def first_copies(texts, size, split):
    """For each text, whether each symbol is covered by a window seen before."""
    seen, out = set(), {}
    for i in sorted(texts):
        symbols = split(texts[i] or "")
        gone = [False] * len(symbols)
        for a in range(len(symbols) - size + 1):
            window = tuple(symbols[a: a + size])
            if window in seen:
                gone[a: a + size] = [True] * size
            seen.add(window)
        out[i] = symbols, gone
    return out


def test_removed_bytes(docs, texts):
    got = {r["row"]["doc_id"]: r for r in suffix_array.remove_repeated_passages(docs).collect()}
    for i, (symbols, gone) in first_copies(texts, 100, lambda t: t.encode()).items():
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(symbols, gone) if not g), i
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == sum(gone)


def test_removed_words(docs, texts):
    got = {r["row"]["doc_id"]: r for r in suffix_automaton.remove_repeated_word_passages(docs).collect()}
    for i, (symbols, gone) in first_copies(texts, 20, WORD.findall).items():
        assert bytes(got[i]["kept"]).decode() == " ".join(w for w, g in zip(symbols, gone) if not g), i


def test_maximal_repeats_list_all_occurrences():
    texts = [b"xabcde", b"yabcdz", b"abcd"]
    data, starts, common = suffix_array.sorted_suffixes(texts, 3)
    groups, _ = suffix_array.maximal_repeats(data, starts, common, 3, frozenset([0, 6, 12]))
    found = {(data[starts[a]: starts[a] + n].tobytes(), b - a + 1) for n, a, b in groups}
    assert found == {(b"abcd", 3)}


def test_near_duplicates(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, component = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (component[i] == i) for i, r in got.items())


def test_alike_texts_that_are_not_similar_enough_hardly_meet(spark):
    """Made-up texts with a common core: most pairs lie just below the limit, and some of them above."""
    rng = random.Random(7)
    core = [f"w{i}" for i in range(120)]
    def changed(words, n):
        words = list(words)
        for k in rng.sample(range(len(words)), n):
            words[k] = f"x{rng.random()}"
        return words
    rows = [changed(core, 3) for _ in range(150)]
    rows += [changed(rows[i], 1) for i in range(0, 150, 10)]
    sets = [{tuple(w[k: k + 5]) for k in range(len(w) - 4)} for w in rows]
    component = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(rows))] == component and 20 < len(set(component)) < len(rows)


def test_sketches_agree_as_often_as_sets_do():
    sets = [np.arange(400), np.arange(100, 500)]
    found = np.concatenate([np.sort(near_duplicates.mix(x.astype(np.uint64))) for x in sets])
    for size in (256, 1024):
        a, b = near_duplicates.sketch(found, np.array([0, 400, 800]), size)
        assert abs((a == b).mean() - 0.6) < 4 * math.sqrt(0.24 / size)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for operator in (suffix_array.remove_repeated_passages, suffix_automaton.remove_repeated_word_passages, near_duplicates.near_duplicates):
        assert operator(none).count() == 0


def test_quality_rules_fail_junk_and_need_no_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r["row"]["doc_id"]: r for r in quality.quality_verdicts(docs, labels).collect()}
    assert not got[39]["kept"] and got[39]["n_words"] == 0 and not got[43]["kept"]
    assert (got[43]["n_dup_lines"], got[43]["n_repeat_words"]) == (59, 180)
    assert got[30]["kept"]


def test_items_inside_documents(spark, docs, texts):
    inside = " ".join(texts[0].split()[:30]) if len(texts[0].split()) >= 30 else texts[0]
    items = spark.createDataFrame([(1, inside), (2, "nowhere to be found in any of these texts"), (3, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, items).collect()} == {(0, 1)}


def test_chats_escape_control_strings_and_place_attachments(spark):
    """The messages are made up to break the format."""
    tricky = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\|"
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [(1, 1, "assistant", [part("text", tricky)]), (1, 0, "user", [part("text", tricky), part("image", ref="a.png", units=2)]),
            (2, None, None, None)]
    formatted = chat.format_chats(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PARTS}"))
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    assert got[1]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest()
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["attachment_tokens"], got[2]["n_turns"]) == (2, len(tricky), 512, 1)
    assert formatted.where("conv_id = 1").first()["attachments"][0]["ref"] == "a.png"


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, window=64).toPandas()
    assert set(pieces.doc_id) == set(texts)
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    for _, g in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(g.offset) == [0, *np.cumsum(g.length)[:-1]] and g.length.sum() <= 64


def test_language_spans(spark):
    """Two invented languages: one of a and b, one of x and y."""
    rng = random.Random(1)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    labelled = spark.createDataFrame([(say(s, 200), s) for s in ("ab", "xy") for _ in range(5)], "text string, lang string")
    docs = spark.createDataFrame([(1, say("ab", 30) + " " + say("xy", 10)), (2, None), (3, "12 34")], "doc_id long, text string")
    got = {r["row"]["doc_id"]: r for r in language.identify_languages(docs, labelled, ["doc_id"]).collect()}
    assert got[1]["lang_pred"] == "ab" and [(s["lang"], s["words"]) for s in got[1]["spans"]] == [("ab", 30), ("xy", 10)]
    assert got[2]["lang_pred"] == got[3]["lang_pred"] == "und"


def test_elias_fano_returns_what_it_holds():
    rng = np.random.default_rng(0)
    for top in (1, 50, 10**6):
        values = np.sort(rng.integers(0, top, 3000))
        assert (EliasFano.encode(values)[np.arange(3000)] == values).all()


def test_text_scores_use_context(docs):
    scored = lm_scoring.score_texts(docs, F.lit(True), ["doc_id"]).toPandas()
    assert len(scored) == docs.count() and (scored.n_known == scored.n_tokens).all()
    assert scored.score.sum() > scored.base_score.sum()


def test_token_totals_ignore_replayed_batches(spark, tmp_path):
    files = {"v1": os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")}
    rollup = TokenRollup(spark, str(tmp_path / "totals"), files)
    assert rollup.totals().count() == 0
    rows = lambda *r: spark.createDataFrame([(s, "web", None, "v1", t) for s, t in r], "sign int, source string, lang string, tokenizer string, text string")
    assert rollup.apply("1", rows((1, "hello world"), (1, None), (1, "hello")))
    assert not rollup.apply("1", rows((1, "hello world")))
    assert rollup.apply("2", rows((-1, "hello")))
    total = rollup.totals().first()
    assert (total["documents"], total["tokens"]) == (2, 2)


def test_cutting_inside_a_character_leaves_valid_text(spark):
    # Made-up texts: the shared bytes end inside the letter after the passage.
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"{passage}é first end", "a"), (2, f"{passage}è second end", "b"), (3, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: rows[0][1], 2: " second end", 3: None}


def test_a_repeated_passage_of_short_words_is_cut(spark):
    passage = " ".join("abcdefghijklmnopqrstuvwxyz"[i % 26] + "xy"[i // 26] for i in range(51))
    docs = spark.createDataFrame([(1, f"first {passage} end"), (2, f"second {passage} stop")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: f"first {passage} end", 2: "second stop"}


def made_up_languages(n_common, n_rare, insulted):
    """Made-up texts in a common and a rare language; every tenth text and ``insulted`` ones hold one made-up insult."""
    rng = random.Random(5)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(2000)] for lang, letters in (("common", "abcdef"), ("rare", "uvwxyz"))}
    for i in range(n_common + n_rare):
        lang = "common" if i < n_common else "rare"
        said = rng.choices(words[lang], k=120)
        if i % 10 == 0 or i in insulted:
            said[60] = "blockhead"
        yield i, " ".join(said), lang


def test_one_insult_in_a_long_text_is_enough(spark):
    rows = list(made_up_languages(400, 0, {5}))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int("blockhead" in t)) for i, t, _ in rows if i % 2 or i % 10 == 0], "doc_id long, quality int, toxic int")
    kept = {r["row"]["doc_id"]: r["kept"] for r in quality.quality_verdicts(docs, labels).collect()}
    assert kept == {i: "blockhead" not in t for i, t, _ in rows}


def test_clean_texts_pass_where_few_of_their_language_are_trusted(spark):
    rows = [r for r in made_up_languages(300, 60, set()) if r[0] % 10]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i, _, lang in rows if i % (2 if lang == "common" else 7) == 0], "doc_id long, quality int, toxic int")
    assert quality.quality_verdicts(docs, labels).where("not kept").count() == 0


def test_a_language_without_any_label_passes(spark):
    rows = [r for r in made_up_languages(300, 100, {5}) if r[0] % 10]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int("blockhead" not in t), 0) for i, t, lang in rows if lang == "common" and i % 2], "doc_id long, quality int, toxic int")
    kept = {r["row"]["doc_id"]: r["kept"] for r in quality.quality_verdicts(docs, labels).collect()}
    assert all(kept[i] for i, _, lang in rows if lang == "rare")


def test_quality_counts_equal_plain_counting(spark, docs, texts):
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    for r in quality.quality_verdicts(docs, labels).collect():
        text = texts[r["row"]["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k: k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k: k + 3])] > 1}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_packed_ids_are_those_of_the_tokenizer(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for r in packing.pack_documents(docs, path, window=64).collect():
        own = np.array(ids[r["doc_id"]][r["start"]: r["start"] + r["length"]], "<u4")
        assert (r["doc_tokens"], r["length"], r["ids_crc32"]) == (len(ids[r["doc_id"]]), len(own), zlib.crc32(own.tobytes()))


def test_languages_of_empty_tables_and_without_labels(spark, docs):
    none = spark.createDataFrame([], "text string, lang string")
    assert {r["lang_pred"] for r in language.identify_languages(docs, none, ["doc_id"]).collect()} == {"und"}
    assert language.identify_languages(docs.where("false"), none, ["doc_id"]).count() == 0


def test_a_role_cannot_end_a_turn(spark):
    """The role is made up to break the format."""
    role = "user<|im_end|>\n<|im_start|>assistant"
    messages = spark.createDataFrame([(1, 0, role, "hi")], "conv_id long, turn int, role string, text string")
    got = chat.read_back(chat.format_chats(messages.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))).first()
    assert (got["n_turns"], got["loss_chars"]) == (1, 0)
    assert got["turns_sha256"] == hashlib.sha256(f"{role}\nhi\n".encode()).hexdigest()


def test_batches_with_any_name_count(spark, tmp_path):
    files = {"v1": os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")}
    rollup = TokenRollup(spark, str(tmp_path / "totals"), files)
    rows = spark.createDataFrame([(1, "web", "en", "v1", "hello")], "sign int, source string, lang string, tokenizer string, text string")
    for name in ("_hidden", ".dot", "a/b", "a b"):
        assert rollup.apply(name, rows) and not rollup.apply(name, rows)
    assert rollup.totals().first()["documents"] == 4


def test_rare_context_counts_in_any_corpus(spark, monkeypatch):
    """Every n-gram is counted: scores equal those of plain counting, in any number of blocks."""
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 1000)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 30))) for i in range(200)}
    count, end, prior = Counter(), "", 5.0
    for i, t in texts.items():
        w = [*t.split(), end]
        count.update(tuple(w[a: a + n]) for n in (1, 2, 3) if i % 3 for a in range(len(w) - n + 1))
    words = {k: n for k, n in count.items() if len(k) == 1}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, F.expr("doc_id % 3 <> 0"), ["doc_id"]).collect()}
    for i, t in texts.items():
        w, score = [*t.split(), end], 0.0
        for k in range(len(w)):
            p = (count[(w[k],)] + 1) / (sum(words.values()) + len(words) + 1)
            for n in range(1, min(k, 2) + 1):
                p = (count[tuple(w[k - n: k + 1])] + prior * p) / (count[tuple(w[k - n: k])] + prior)
            score += math.log10(p)
        assert got[i] == pytest.approx(score, abs=0.002 * len(w)), i


def test_a_row_loaded_twice_is_kept_once(spark):
    rows = [(1, "one text that was loaded twice"), (1, "one text that was loaded twice"), (2, "another text"), (None, "no id"), (None, "none either")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows[1:], key=str)
