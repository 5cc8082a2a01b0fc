"""Benchmark passages against a direct search for every window."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from ratewise.llm import decontamination as dc
from ratewise.llm import word_hash as wh

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_search(text, items, window):
    """Hit word places and item ids, by comparing every window at every place."""
    words = WORD.findall(lowered(text))
    hit, names = set(), set()
    for name, body in items:
        own = WORD.findall(lowered(body))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(words), hit, names


def test_word_hashes_tell_words_apart_and_ignore_their_place(monkeypatch):
    monkeypatch.setattr(wh, "PIECE", 64)
    wh._powers.clear()
    rng = random.Random(3)
    texts = [None, "", "Ab ab AB", "x" * 500 + " tail", " lead  é é ", *(" ".join(rng.choice(["a", "bc", "Élan", "d9"]) for _ in range(rng.randrange(90))) for _ in range(40))]
    found = wh.hash_words(pa.array(texts), wh.letters_and_digits())
    seen = {}
    for i, text in enumerate(texts):
        words = WORD.findall(lowered(text))
        hashes = found.hashes[found.of(i)].tolist()
        assert len(words) == len(hashes)
        for w, h in zip(words, hashes):
            assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)
    wh._powers.clear()


def test_matches_equal_a_direct_search(spark):
    rng = random.Random(11)
    vocabulary = ["a", "b", "c", "dé", "7"]
    draw = lambda lo, hi: " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(lo, hi)))
    for shortest in (1, 2, 4):
        items = [(i, draw(shortest, 12)) for i in range(12)] + [(90, ""), (91, None), (92, "...")]
        texts = [draw(0, 60) for _ in range(60)] + [None, "", "!!", items[0][1], "A, B; c"]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        bench = spark.createDataFrame(items, "item_id long, text string")
        rows = {r.doc_id: r.match for r in dc.mark_passages(docs, bench, window=5).collect()}
        for i, text in enumerate(texts):
            n, hit, names = by_search(text, items, 5)
            got = {w for p in rows[i].passages for w in range(p.start, p.end)}
            assert (rows[i].n_words, got, set(rows[i]["items"])) == (n, hit, names), (text, shortest)


def test_groups_of_items_add_up(spark, monkeypatch):
    monkeypatch.setattr(dc, "GROUP_WORDS", 6)
    items = [(1, "one two three four"), (2, "five six seven eight"), (3, "nine ten eleven twelve"), (4, "one two three four")]
    docs = spark.createDataFrame([(1, "x one two three four y five six seven eight"), (2, "clean")], "doc_id long, text string")
    rows = {r.doc_id: r.match for r in dc.mark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=4).collect()}
    assert rows[1]["items"] == ["1", "2", "4"] and [tuple(p) for p in rows[1].passages] == [(1, 5), (6, 10)]
    assert rows[2]["items"] == []


def test_passages_are_cut_and_leaked_documents_go(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    clean = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"Début. One, TWO three four! {clean}", "m"), (2, "one two three four", "m"), (3, clean, "m"), (4, None, "m"), (5, "", "m")],
        "doc_id long, text string, match string")
    rows = {r.doc_id: r.text for r in dc.cut_passages(docs, items, window=4).collect()}
    assert rows == {1: f"Début. ! {clean}", 3: clean, 4: None, 5: ""}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.mark_passages(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert dc.mark_passages(one, items).first().match.passages == []


def test_items_without_an_id_are_matched(spark):
    items = spark.createDataFrame([(None, "one two three four"), (2, "five six seven eight")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x one two three four y"), (2, "five six seven eight one two three four")], "doc_id long, text string")
    rows = {r.doc_id: r.match for r in dc.mark_passages(docs, items, window=4).collect()}
    assert [tuple(p) for p in rows[1].passages] == [(1, 5)] and rows[1]["items"] == []
    assert [tuple(p) for p in rows[2].passages] == [(0, 8)] and rows[2]["items"] == ["2"]
