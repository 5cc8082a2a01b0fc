"""Find licence notices in documents and tell which licence they name.

Each known notice has a word that must be there.  Around every such word a short
block of the text is compressed with zstandard: plainly, and with each possible
notice as a raw dictionary.  Notices that don't shorten the block are given up, and
the one that shortens its block most is tried first.  A match is confirmed by
comparing the wording: the words that differ are reported, and a notice counts only if most of its words are there in order and
all that tell it apart (names and versions) agree.  Blocks are made of words, so
neither the length of a line nor its breaks and comment signs matter.

Defined cases: a null or empty text has no notices; of notices that shorten a
block equally the first in ``NOTICES`` wins; every notice of a text is reported,
repeated ones too, but words that name a licence count for one notice only, so
of two versions given for one name the first is reported; the opening that the
BSD licences share counts as BSD-3-Clause if no further conditions follow;
documents without notices have an empty list; an empty table gives an empty
result; other columns are not read.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.corpus import read_table

# Usual notices by SPDX identifier.
FSF = "under the terms of the GNU {} License as published by the Free Software Foundation, version {} of the License"
NOTICES = {
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", FSF.format("General Public", 3)],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", FSF.format("General Public", 2)],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", FSF.format("Lesser General Public", 3)],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", FSF.format("Lesser General Public", 2.1)],
    "LGPL-2.0": ["Licensed under the GNU Library General Public License, version 2.", FSF.format("Library General Public", 2)],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", FSF.format("Affero General Public", 3)],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}
for _short, _terms in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}.", f"This work is licensed under a Creative Commons {_terms} {_version} {_scope} License."]
for _name in ("GPL", "LGPL", "AGPL"):
    NOTICES[f"{_name}-3.0"].append(f"Licensed under {_name}v3.")
for _licence, _texts in NOTICES.items():
    _texts += [f"SPDX-License-Identifier: {_licence}", f"License: {_licence}"]
COMMON = set("a an and any are as available by conditions copy form foundation free in into is license licensed made met of or public published released software source subject terms that the this to under use with work version v".split())
# Words may be parted by line breaks and comment signs.
CUES = r"(?i)licen[sc]e|creative\W+commons|permission\W+(is|to)\b|redistribution|unencumbered"
# Between the words that name a licence, these name another one.
OTHER_NAMES = set("affero alike apache bsd commercial derivatives eclipse isc lesser library mit mozilla nc nd noncommercial noderivatives sa sharealike".split())
LEAST_WORDING = 0.8
# An agreeing word is worth a gap of so many added words.
WORD_WORTH = 6
LEVEL = 3
# The conditions of a BSD licence, with room for long names, are shorter.
BSD_WORDS = 400
WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[A-Za-z]+")
FOUND = T.ArrayType(T.StructType([
    T.StructField("licence", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("saved", T.IntegerType()), T.StructField("missing", T.ArrayType(T.StringType())), T.StructField("added", T.ArrayType(T.StringType()))]))


def plain_word(word: str) -> str:
    """A word in lower case; 3.0 and 3 are one version, licence and license one word."""
    return re.sub(r"(\.0)+$", "", word.lower()).replace("licenc", "licens")


def words_of(text: str) -> list[str]:
    return [plain_word(w) for w in WORD.findall(text)]


def agreeing(notice: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Places of the words that agree in order, for texts that both go on from a common word."""
    worth = [[0] * (len(words) + 1) for _ in range(len(notice) + 1)]
    for i in reversed(range(len(notice))):
        row, below = worth[i], worth[i + 1]
        for j in reversed(range(len(words))):
            row[j] = max(0, below[j], row[j + 1] - 1, WORD_WORTH + below[j + 1] if notice[i] == words[j] else 0)
    pairs, i, j = [], 0, 0
    while i < len(notice) and j < len(words) and worth[i][j]:
        if notice[i] == words[j] and worth[i][j] == WORD_WORTH + worth[i + 1][j + 1]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif worth[i][j] == worth[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs


def bsd_licence(after: list[str]) -> str:
    """Which BSD licence goes on with these words after the opening that all of them share."""
    conditions, disclaimer, _ = " ".join(after[:BSD_WORDS]).partition("this software is provided")
    if "advertising materials mentioning" in conditions:
        return "BSD-4-Clause"
    return "BSD-2-Clause" if disclaimer and "endorse or promote" not in conditions else "BSD-3-Clause"


class Notice:
    def __init__(self, licence: str, text: str) -> None:
        self.licence, self.words = licence, words_of(text)
        self.names = {w for w in self.words if w not in COMMON}
        self.anchor = max(sorted(self.names), key=len)
        self.at = self.words.index(self.anchor)
        self.reach = 2 * len(self.words) + 16
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
            " ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def compare(self, words: list[str], at: int) -> dict | None:
        """The confirmed notice whose anchor is word ``at``: its agreeing, missing and added words."""
        before = agreeing(self.words[: self.at][::-1], words[max(0, at - self.reach) : at][::-1])
        after = agreeing(self.words[self.at + 1 :], words[at + 1 : at + 1 + self.reach])
        pairs = [(self.at - 1 - i, at - 1 - j) for i, j in reversed(before)] + [(self.at, at)] + [(self.at + 1 + i, at + 1 + j) for i, j in after]
        kept, places = {i for i, _ in pairs}, {j for _, j in pairs}
        missing = [w for i, w in enumerate(self.words) if i not in kept]
        if len(kept) < LEAST_WORDING * len(self.words) or any(w not in COMMON for w in missing):
            return None
        named = [j for i, j in pairs if self.words[i] in self.names]
        if any(j not in places and (words[j] in OTHER_NAMES or words[j][0].isdigit()) for j in range(named[0], named[-1])):
            return None
        first, last = pairs[0][1], pairs[-1][1]
        return {"first": first, "last": last, "named": named, "missing": missing, "added": [words[j] for j in range(first, last) if j not in places]}


class NoticeMatcher:
    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.known = defaultdict(list)
        for licence, texts in NOTICES.items():
            for text in texts:
                notice = Notice(licence, text)
                self.known[notice.anchor].append(notice)

    def match(self, words: list[str]) -> list[dict]:
        """The confirmed notices of a text's words."""
        possible = []
        for at, word in enumerate(words):
            for notice in self.known.get(word, ()):
                block = words[max(0, at - notice.reach) : at + 1 + notice.reach]
                if notice.names <= set(block) and re.search(CUES, line := " ".join(block)):
                    saved = len(self.plain.compress(line.encode())) - len(notice.compressor.compress(line.encode()))
                    if saved > 0:
                        possible.append((saved, at, notice))
        found, taken = [], set()
        for saved, at, notice in sorted(possible, key=lambda p: -p[0]):
            match = None if at in taken else notice.compare(words, at)
            if match is None or not taken.isdisjoint(match["named"]):
                continue
            if any(m["licence"] == notice.licence and m["first"] <= match["last"] and match["first"] <= m["last"] for m in found):
                continue
            taken.update(match["named"])
            bsd = words[match["first"]] == "redistribution"
            found.append(match | {"saved": saved, "licence": bsd_licence(words[match["last"] + 1 :]) if bsd else notice.licence})
        return sorted(found, key=lambda m: m["first"])


def notices(text: str, matcher: NoticeMatcher) -> list[dict]:
    """Notices of a text with their places, each up to its closing full stop."""
    places = [m.span() for m in WORD.finditer(text)]
    found = []
    for match in matcher.match([plain_word(text[a:b]) for a, b in places]):
        end = places[match["last"]][1]
        found.append({k: match[k] for k in ("licence", "saved", "missing", "added")} | {"start": places[match["first"]][0], "end": end + text.startswith(".", end)})
    return found


def find_notices(docs: DataFrame, text: str = "text", name: str = "notices") -> DataFrame:
    """Add the licence notices of every document."""
    arrow = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.int32()),
                                ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))

    @F.arrow_udf(FOUND)
    def run(texts: pa.Array) -> pa.Array:
        matcher = NoticeMatcher()
        return pa.array([notices(t, matcher) if t else [] for t in texts.to_pylist()], arrow)

    return docs.withColumn(name, run(F.when(F.col(text).rlike(CUES), F.col(text))))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the wording that differs from the usual notice."""
    found = find_notices(read_table(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")
