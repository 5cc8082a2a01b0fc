"""Corpus operators on small made-up rows, odd ones included, against direct computations."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratewise.llm import exact_dedup, huffman, licences, line_chain, mixing, ngram_join, pseudonyms, quality, quotient_filter, secrets, sharding, token_files

SCHEMA = "doc_id long, text string, source string, slot string, copy string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Random word sequences with copies, near copies, empty, short and long texts."""
    rng = random.Random(5)
    words = [a + b for a in "tknrs" for b in ("a", "é", "o", "ul")]
    out = [None, "", " ", "one", "One", "one two", "two one", "É é", "x" * 3000]
    for size in (12, 40, 150, 700):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(size)]
        for edits in (0, 0, 0, 1, 1, 2, 3, 5, 9):
            changed = list(base)
            for _ in range(edits):
                changed[rng.randrange(size)] = "edit" + str(rng.randrange(99))
            out.append(" ".join(changed))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "a", "b") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    rows = {r.key: r for r in exact_dedup.find_copies(docs).collect()}
    for body, members in groups.items():
        for i in members:
            r = rows[i]
            assert (r.keep_key, r.group_size, r.kept) == (max(members), len(members), i == max(members))
            assert bytes(r.digest) == hashlib.sha256(body.encode()).digest()
    assert exact_dedup.find_copies(nothing).count() == 0
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    parts = [rng.choice(values, 2000) for _ in range(4)]
    bits = quotient_filter.quotient_bits(20_000)
    rows = sorted((r for p in parts for r in quotient_filter.build(p, bits)), key=lambda r: r["block"])
    merged = [quotient_filter.merge(list(g), bits) for _, g in itertools.groupby(rows, key=lambda r: r["block"])]
    wanted = np.unique(np.concatenate(parts), return_counts=True)
    assert (np.concatenate([m[0] for m in merged]) == wanted[0]).all() and (np.concatenate([m[1] for m in merged]) == wanted[1]).all()


@pytest.mark.parametrize("law", [ngram_join.Likeness(3, 9, 10), ngram_join.Likeness()])
def test_near_groups_equal_all_pairs(docs, nothing, texts, law):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", (t or "").translate(LOWER))
        n = law.words
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()})
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if common and common * law.under >= law.over * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.key: (r.n_shingles, r.component) for r in ngram_join.near_groups(docs, law).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_groups(nothing, law).count() == 0


def test_shards(docs, nothing, texts):
    rows = sharding.place_documents(docs, 5).collect()
    assert len(rows) == len(texts)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(body) + 8, zlib.crc32(body))
        assert r.grown_shard in (r.shard, 5)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.place_documents(nothing, 5).count() == 0
    keys = np.random.default_rng(2).integers(0, 1 << 64, 40_000, dtype=np.uint64)
    assert np.bincount(sharding.jump_hash(keys, 8)).min() > 4700


def test_mixture(docs, nothing, texts):
    u = (np.arange(100_000) + 0.5) / 100_000
    for mean in (0.3, 1.0, 7.5, 900.0):
        drawn = mixing.poisson_quantile(u, mean)
        assert abs(drawn.mean() - mean) < 0.01 * mean and abs(drawn.var() - mean) < 0.02 * mean
    once = mixing.mix(docs, weights={"s1": 3.0, "s2": 1.0}).select("doc_id", "copy").collect()
    assert once == mixing.mix(docs, weights={"s1": 3.0, "s2": 1.0}).select("doc_id", "copy").collect()
    assert once and all(r.doc_id % 3 and r.doc_id % 7 for r in once)
    assert mixing.mix(nothing).count() == 0


def test_token_files_round_trip(spark, docs, nothing, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_tokens(docs, str(tmp_path / "a"), path)
    start = 0
    for r in sorted(token_files.read_tokens(spark, str(tmp_path / "a")).collect()):
        ids = [*tokenizer.encode(texts[r.key] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r["size"], np.frombuffer(r.ids, dtype="<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_tokens(nothing, str(tmp_path / "b"), path)
    assert token_files.read_tokens(spark, str(tmp_path / "b")).count() == 0


def test_code_lengths_keep_the_limit():
    counts = np.array([0, *(2**i for i in range(25)), 7])
    lengths = huffman.code_lengths(counts, 8).astype(float)
    assert lengths[0] == 0 and lengths.max() == 8 and np.sum(2.0 ** -lengths[1:]) == 1


def test_line_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    sizes, turns = np.array([3, 1, 0, 5]), rng.normal(size=(2, 2))
    odds = rng.normal(size=9)
    forward, backward = line_chain.messages(odds, sizes, turns)
    got, at = line_chain.sigmoid(forward + backward), 0
    for n in sizes:
        total = np.zeros(n)
        weight = 0.0
        for labels in itertools.product((0, 1), repeat=int(n)):
            w = np.exp(sum(o * y for o, y in zip(odds[at : at + n], labels)) + sum(turns[a, b] for a, b in zip(labels, labels[1:])))
            total += w * np.array(labels)
            weight += w
        assert np.allclose(got[at : at + n], total / weight)
        at += n


def test_quality_tells_held_out_documents_apart(spark):
    rng = random.Random(8)
    line = lambda: " ".join(rng.choice(["the", "of", "river", "stone", "and", "walks"]) for _ in range(12)) + "."
    junk = lambda: " | ".join(rng.choice(["BUY", "NOW", "$$$", "###"]) for _ in range(12))
    rows = [(i, "\n".join([line(), *((line if i % 2 else junk)() for _ in range(5))]), i % 2) for i in range(400)] + [(900, None, 1), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_on(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.add_quality(docs, model).collect()}
    assert all((scores[i] >= quality.THRESHOLD) == (i % 2 == 1) for i in range(200, 400))
    assert 0 <= scores[900] == scores[901] <= 1


def test_secrets(spark, nothing):
    # All credentials here are made up for the test.
    key, hexed = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    rows = [(1, f'é token = "{hexed}" {key}'), (2, "secret=ab password: short1 PASSWORD='longer1'"), (3, None), (4, "x" * 5000), (5, "q8Zr2LmN0vXc7TbY4kWpE9sD")]
    found = {r.key: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = lambda r: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.known]
    assert spans(found[1]) == [("assign", 2, 43), ("hex", 11, 43), ("access", 45, 65)]
    assert spans(found[2]) == [("assign", 10, 26), ("assign", 27, 44)]
    assert not found[3].known and not found[4].known and not found[4].random
    assert [s.value for s in found[5].random] == [rows[4][1]]
    assert secrets.find_secrets(nothing).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers and addresses are made up for the test.
    assert sorted(pseudonyms.permute(i, 777, b"k", "x") for i in range(777)) == list(range(777))
    text = "pay 4111 1111 1111 1111 on 2024-02-29, not 4111 1111 1111 1112 or 2023-02-29; ann.b@example.org 10.1.2.3"
    docs = spark.createDataFrame([(1, text), (2, "again 4111 1111 1111 1111"), (3, None), (4, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonyms.add_pseudonyms(docs, b"k").collect()}
    assert [f.kind for f in rows[1].replaced] == ["card", "date", "email", "ip"]
    assert rows[1].text[4:23] == rows[2].text[6:] != "4111 1111 1111 1111"
    assert "4111 1111 1111 1112 or 2023-02-29" in rows[1].text and len(rows[1].text) >= len(text) - 6
    assert rows[3].text is None and rows[4].text == "" and rows[3].replaced == []


def test_licence_notices(spark):
    rows = [(1, "a b\nLicensed under CC BY-NC 4.0.\nc"), (2, "Licensed under the terms of the Apache License, Version 2.0"), (3, "License to kill"), (4, None)]
    found = {r.doc_id: r.notices for r in licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(n.licence, n.start, n.end) for n in found[1]] == [("CC-BY-NC-4.0", 4, 32)]
    assert [(n.licence, n.added) for n in found[2]] == [("Apache-2.0", ["the", "terms", "of"])]
    assert found[3] == [] and not found[4]


def test_licence_notices_in_long_lines():
    rng, matcher = random.Random(3), licences.NoticeMatcher()
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 9))) for _ in range(6000)]
    given = {1000: ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), 3000: ("MIT", "Released under the MIT License."), 3001: ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")}
    text = " ".join(given[i][1] if i in given else w for i, w in enumerate(words))
    assert [(n["licence"], text[n["start"] : n["end"]]) for n in licences.notices(text, matcher)] == list(given.values())
    assert licences.notices("Licensed under CC BY-XX-YY-ZZ 9.0.", matcher) == []


# Usual file headers, wrapped as in source files.
HEADERS = {
    "MIT": "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files (the \"Software\"), to deal\n */",
    "Apache-2.0": "# Licensed under the Apache License,\n# Version 2.0 (the \"License\"); you may not use this file",
    "GPL-2.0": "// This program is free software; you can redistribute it and/or modify\n// it under the terms of the GNU General Public License as published by\n// the Free Software Foundation; either version 2 of the License, or\n// (at your option) any later version.",
    "LGPL-2.1": " * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.",
    "AGPL-3.0": "# it under the terms of the GNU Affero General Public License as\n# published by the Free Software Foundation, either version 3 of the\n# License, or (at your option) any later version.",
    "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n3. Neither the name of the copyright holder nor the names of its contributors may be used to\nendorse or promote products\nTHIS SOFTWARE IS PROVIDED BY",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice\nTHIS SOFTWARE IS PROVIDED BY",
    "ISC": "Permission\nto use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    "EPL-2.0": " * This program and the accompanying materials are made\n * available under the terms of the Eclipse Public License 2.0\n * which is available at https://www.eclipse.org/legal/epl-2.0/",
    "Unlicense": "This is free and unencumbered software released\ninto the public domain.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative\nCommons Attribution-ShareAlike 4.0\nInternational License.",
}


def test_wrapped_licence_headers(spark):
    rows = [(name, f"before\n{text}\nafter") for name, text in HEADERS.items()]
    found = licences.find_notices(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {r.name: [n.licence for n in r.notices] for r in found} == {name: [name] for name in HEADERS}


def test_each_personal_format_is_found_alone(spark):
    # Numbers and addresses are made up for the test.
    values = {"email": "ann.b@example.org", "iban": "GB82 WEST 1234 5698 7654 32", "ip": "10.1.2.3", "social": "123-45-6789", "card": "4111111111111111", "phone": "(555) 123-4567"}
    rows = [*values.items(), ("date", "12/05/1990"), ("date", "12.05.1990"), ("date", "1990-05-12")]
    found = pseudonyms.add_pseudonyms(spark.createDataFrame([(k, v, f"so {v} it is") for k, v in rows], "kind string, value string, text string"), b"k").collect()
    assert all([f.kind for f in r.replaced] == [r.kind] and r.value not in r.text for r in found)


def test_phone_numbers_in_any_grouping():
    # Numbers are made up for the test.
    for phones in (["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958"], ["+49 30 1234567", "+49 30/1234567"], ["+15551234567", "5551234567", "555-123-4567"], ["+33 1 23 45 67 89"]):
        new = [pseudonyms.replace_values(f"call {p} 12 times", b"k") for p in phones]
        assert all(p not in text and text.endswith(" 12 times") and [f["kind"] for f in found] == ["phone"] for p, (text, found) in zip(phones, new, strict=True))
        assert len({re.sub(r"\D|\(0\)", "", text)[-9:] for text, _ in new}) == 1
    for other in ("1700000000", "+12345678", "9911234567"):
        assert pseudonyms.replace_values(other, b"k") == (other, [])


def joined_secrets(count):
    """Texts with made-up secrets behind names and paths, among long strings that aren't random."""
    rng = random.Random(11)
    draw = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    given = [(draw(40), "AWS_SECRET_ACCESS_KEY={}") if i % 2 else (draw(24), "com/services/hooks/incoming/{}") for i in range(count)]
    names = [f"see docs/aaa_{'abcab' * rng.randint(4, 9)}_{i % 7}" for i in range(9 * count)]
    return [s for s, _ in given], [(i, f"set {form.format(s)} now") for i, (s, form) in enumerate(given)] + [(count + i, n) for i, n in enumerate(names)]


def test_secrets_behind_names_and_paths(spark):
    values, rows = joined_secrets(60)
    found = {r.key: r.random for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    hits = [i for i, v in enumerate(values) if any(v in s.value for s in found[i])]
    assert len(hits) >= 0.9 * len(values)
    assert all(len(found[i]) == 1 and rows[i][1][found[i][0].start : found[i][0].end] == found[i][0].value for i in hits)
    assert not any(found[i] for i in range(len(values), len(rows)))


def test_very_long_addresses_and_runs_of_letters():
    # Made-up addresses.
    text = "x" * 1_000_000 + " ..._" + "name" * 250 + "@example.org, " + "a." * 100_000 + " 1@b.co"
    started = time.monotonic()
    new, found = pseudonyms.replace_values(text, b"key")
    assert time.monotonic() - started < 5
    assert [text[f["start"] : f["end"]] for f in found] == ["name" * 250 + "@example.org", "1@b.co"]
    assert len(new) == len(text) and new != text
    assert pseudonyms.replace_values(text, b"key")[0] == new


def test_nul_is_part_of_a_word(spark):
    rows = [(1, "a\0b c d e f"), (2, "a b c d e f"), (3, "a\0b c d e f")]
    found = {r.key: r for r in ngram_join.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(found[i].n_shingles, found[i].component) for i in (1, 2, 3)] == [(1, 1), (2, 2), (1, 1)]


@pytest.mark.parametrize("text, licence", [
    ("// SPDX-License-Identifier: MIT", "MIT"), ("License: BSD-3-Clause", "BSD-3-Clause"), ("Licensed under GPLv3", "GPL-3.0"), ("Licensed under CC0 1.0", "CC0-1.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY-NC-SA 3.0.", "CC-BY-NC-SA-3.0"), ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1")])
def test_short_notices(text, licence):
    assert [n["licence"] for n in licences.notices("Some words before it.\n" + text + "\nand some words after it", licences.NoticeMatcher())] == [licence]


def test_savings_choose_the_notices():
    class Constant:
        def compress(self, data):
            return b""

    matcher = licences.NoticeMatcher()
    assert licences.notices("Released under the MIT License.", matcher)
    for notice in itertools.chain(*matcher.known.values()):
        notice.compressor = Constant()
    matcher.plain = Constant()
    assert licences.notices("Released under the MIT License.", matcher) == []


def test_common_phrases_do_not_tie_unlike_texts_together(spark):
    # Texts made up for the test: random words around a few phrases that many of them use.
    rng = np.random.default_rng(3)
    phrases = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(8)]
    texts = [" ".join([*(f"w{w}" for w in rng.integers(0, 10**6, 90)), *rng.permutation(phrases)[:4]]) for _ in range(600)]
    texts.append(texts[0].replace(" ", " also ", 1))
    law = ngram_join.Likeness()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_join.candidates(ngram_join.sketch(docs, law).cache(), law).collect()
    assert len({frozenset(row) for row in found}) == 1
    groups = ngram_join.near_groups(docs, law).where("key <> component").collect()
    assert [(row.key, row.component) for row in groups] == [(600, 0)]
