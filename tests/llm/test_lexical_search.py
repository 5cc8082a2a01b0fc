"""Ranked search on small made-up documents and on sf0.001, against a direct loop over all pairs."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ratewise.llm import lexical_search, query_sharing

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, queries, top):
    """(query, rank, key, score) of every result, straight from the definition."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    held = [(key, Counter(terms(text))) for key, text in docs]
    held = [(key, words, sum(words.values())) for key, words in held if words]
    count, length = len(held), sum(n for *_, n in held)
    df = Counter(t for _, words, _ in held for t in words)
    out = []
    for name, text in set(queries):
        asked = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) for t in asked}
        scored = []
        for key, words, n in held:
            m = 75 + 25 * n * count // length
            score = sum(weight[t] * (10**9 * words[t] // (1000 * words[t] + 12 * m)) for t in asked if t in words)
            if score > 0:
                scored.append((-score, key))
        out += [(name, i, key, -score) for i, (score, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


def found(spark, docs, queries, top):
    rows = lexical_search.rank_documents(docs, queries, top).collect()
    return sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in rows), key=repr)


@pytest.mark.parametrize("cells", [1, lexical_search.CELLS])
@pytest.mark.parametrize("group", [5, lexical_search.GROUP_TERMS])
def test_equals_scoring_all_pairs(spark, monkeypatch, cells, group):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group)
    rng = random.Random(8)
    words = ["a", "B", "the", "É", "é", "x1", "1", "ñ", "longer", "rare"]
    text = lambda n: "".join(rng.choice(words[: rng.randrange(1, 11)]) + rng.choice([" ", ", ", "\0", "_", "\n"]) for _ in range(n))
    docs = [(i, text(rng.randrange(30))) for i in range(150)] + [(7, "rare"), (7, "rare"), (200, None), (201, "?!"), (202, "rare " * 9000)]
    queries = [(f"q{i}", text(rng.randrange(8))) for i in range(7)] + [("copy", "a rare a"), ("copy", "a rare a"), (None, "rare"), ("none", None), ("new", "unseen")]
    d = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, query string, score int").repartition(5)
    q = spark.createDataFrame([(*row, 1) for row in queries], "item_id string, text string, key int")
    assert found(spark, d, q, 4) == ranked(docs, queries, 4)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    q = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert found(spark, d.limit(0), q, 3) == found(spark, d, q.limit(0), 3) == []


def test_job_on_real_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    result = lexical_search.search_documents(spark, folder)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in result.collect()), key=repr) == ranked(docs, items, 20)


def test_shared_sums_are_exact_and_shorter():
    rng = np.random.default_rng(2)
    common = [rng.integers(0, 60, 12).tolist() for _ in range(4)]
    queries = [common[i % 4] + rng.integers(0, 60, 5).tolist() for i in range(40)] + [[3], [3, 3, 3, 3]]
    plan = query_sharing.share(queries, 60)
    values = rng.integers(0, 1 << 40, (60, 9))
    assert (plan.evaluate(values) == np.stack([values[q].sum(0) for q in queries])).all()
    assert plan.additions() < 0.6 * sum(len(q) - 1 for q in queries)
