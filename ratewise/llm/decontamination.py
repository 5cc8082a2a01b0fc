"""Find and cut benchmark passages in training documents.

The normalised words of all benchmark items go into one generalised suffix
automaton.  A document's words are streamed through it; after each word the
automaton knows the longest run of words, ending there, that occurs in some
item.  A run of ``window`` words or more is contamination, and so is a whole
item that is shorter than a window.

The automaton only has to see stretches in which every pair of neighbouring
words occurs in an item; the others are skipped by a table of pair hashes.

Benchmarks are small beside a corpus.  Their items are read in groups of about
``GROUP_WORDS`` words, each with an automaton of its own (about 1 kB a word).
The documents pass through one automaton after the other, so a large benchmark
takes more passes, not more memory.

Defined cases: a null or empty text has no words and no hits; an item without
words matches nothing; items with equal texts are all reported; passages of an
item without an id are hits too, but no item is listed for them; an empty
benchmark leaves all documents clean; repeated rows are each judged; columns
other than key and text pass through ``cut_passages`` untouched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.corpus import read_table, slices, stored
from ratewise.llm.word_hash import Words, hash_words, letters_and_digits, mix

WINDOW = 10
MAX_COVERAGE = 0.5
GROUP_WORDS = 200_000
TABLE_BITS = 22
WORDS = letters_and_digits()


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    """Table places of each word with its successor."""
    return _slots(mix(hashes[:-1] * np.uint64(3) + hashes[1:]))


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of benchmark items."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.singles = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.pairs = np.zeros(1 << TABLE_BITS, dtype=bool)
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
            hashes = np.array(words, dtype=np.uint64)
            self.singles[_slots(hashes)] = True
            self.pairs[_pair_slots(hashes)] = True
        self._mark(items)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state for the longest string of ``p`` followed by ``word``, cut from a longer one if need be."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def _mark(self, items: list[tuple[str, list[int]]]) -> None:
        """Note which items hold each window, and at which states whole short items end."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.window_end = [0] * len(self.next)  # state of a string's last ``window`` words
        for state in order:
            parent = self.link[state]
            if self.length[state] >= self.window:
                self.window_end[state] = self.window_end[parent] or state
        self.items: dict[int, set[str]] = {}
        short: set[int] = set()
        for name, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                if self.window_end[state]:
                    self.items.setdefault(self.window_end[state], set()).add(name)
            if len(words) < self.window:
                self.items.setdefault(state, set()).add(name)
                short.add(state)
        self.short_end = [0] * len(self.next)  # nearest such state on the way to the root, itself included
        for state in order:
            self.short_end[state] = state if state in short else self.short_end[self.link[state]]

    def match(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans (word places, end exclusive, in order, disjoint) and the items they come from."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for lo, hi in self._stretches(words):
            self._stream(words[lo:hi].tolist(), lo, spans, found)
        names = set().union(*(self.items[s] for s in found)) if found else set()
        return _joined(spans), names - {None}

    def _stretches(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Runs of words in which every word, or every neighbouring pair, may occur in an item."""
        if self.shortest < 2:
            inside = np.zeros(len(words) + 2, dtype=np.int8)
            inside[1:-1] = self.singles[_slots(words)]
        else:
            inside = np.zeros(len(words) + 1, dtype=np.int8)
            inside[1:-1] = self.pairs[_pair_slots(words)]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2] + (self.shortest >= 2)
        long = ends - starts >= self.shortest
        return list(zip(starts[long].tolist(), ends[long].tolist()))

    def _stream(self, words: list[int], at: int, spans: list[tuple[int, int]], found: set[int]) -> None:
        state = matched = 0
        for place, word in enumerate(words, at + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            if matched >= self.shortest:
                self._note(state, matched, place, spans, found)

    def _note(self, state: int, matched: int, place: int, spans: list[tuple[int, int]], found: set[int]) -> None:
        if matched >= self.window:
            spans.append((place - matched, place))
            found.add(self.window_end[state])
        end = self.short_end[state if self.length[state] <= matched else self.link[state]]
        while end:
            spans.append((place - self.length[end], place))
            found.add(end)
            end = self.short_end[self.link[end]]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


MATCH = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("passages", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("rest", T.StringType()),
])
MATCH_ARROW = pa.struct([("n_words", pa.int64()), ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         ("items", pa.list_(pa.string())), ("rest", pa.string())])


def item_automata(items: DataFrame, window: int, item: str, text: str) -> Iterator[ItemAutomaton]:
    """One automaton per group of items; at least one, if only an empty one."""
    words = items.agg(F.sum(F.regexp_count(text, F.lit("[^ ]+")))).first()[0] or 0
    groups = max(1, math.ceil(words / GROUP_WORDS))
    dealt = items.select(F.col(item).cast("string").alias("name"), F.col(text).alias("text"),
                         F.pmod(F.xxhash64(item, text), F.lit(groups)).alias("part"))
    for part in range(groups):
        rows = dealt.where(F.col("part") == part).select("name", "text").toArrow()
        found = hash_words(rows.column("text").combine_chunks(), WORDS)
        names = rows.column("name").to_pylist()
        yield ItemAutomaton([(n, found.hashes[found.of(i)].tolist()) for i, n in enumerate(names)], window)


def _matches(automaton: ItemAutomaton, texts: pa.Array, earlier: list[dict | None]) -> pa.Array:
    """Matches of some texts, joined with those of earlier automata."""
    words = hash_words(texts, WORDS)
    rows = []
    for i, before in enumerate(earlier):
        spans, names = automaton.match(words.hashes[words.of(i)])
        if before:
            spans = _joined(spans + [(p["start"], p["end"]) for p in before["passages"]])
            names = names | set(before["items"])
        rows.append({"n_words": int(words.first[i + 1] - words.first[i]), "passages": [{"start": s, "end": e} for s, e in spans],
                     "items": sorted(names), "rest": _rest(words, i, spans) if spans else None})
    return pa.array(rows, MATCH_ARROW)


def _rest(words: Words, text: int, spans: list[tuple[int, int]]) -> str:
    """A text without the given words and all that stands between them."""
    first, at, parts = words.first[text], words.offsets[text], []
    for start, end in spans:
        parts.append(words.data[at : words.starts[first + start]].tobytes())
        at = words.ends[first + end - 1]
    return b"".join([*parts, words.data[at : words.offsets[text + 1] - 1].tobytes()]).decode()


def mark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", item: str = "item_id",
                  item_text: str = "text", name: str = "match") -> DataFrame:
    """Add ``name``: word count, hit passages as word places, ids of the items they come from,
    and the text that is left without them (null if nothing was hit)."""
    marked = docs.withColumn(name, F.lit(None).cast(MATCH))
    for turn, automaton in enumerate(item_automata(items, window, item, item_text)):
        if turn:
            marked = stored(marked, "passages")
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        @F.arrow_udf(MATCH)
        def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            return pa.concat_arrays([pa.array([], MATCH_ARROW), *(
                _matches(shared.value, texts[part], earlier[part].to_pylist()) for part in slices(texts))])

        marked = marked.withColumn(name, match(F.col(text), F.col(name)))
    return marked


def hit_words(match: str = "match") -> Column:
    return F.aggregate(f"{match}.passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE,
                 text: str = "text") -> DataFrame:
    """The documents without benchmark passages; those that are mostly benchmark text go altogether."""
    marked = mark_passages(docs, items, window, text, name="_match")
    kept = marked.where(hit_words("_match") <= F.lit(max_coverage) * F.col("_match.n_words"))
    return kept.withColumn(text, F.coalesce("_match.rest", F.col(text))).drop("_match")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and leaked benchmark items of every document."""
    docs = read_table(spark, folder).select("doc_id", "text")
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    marked = mark_passages(docs, items).select("doc_id", "match")
    return marked.select(
        "doc_id", "match.n_words", hit_words().alias("n_hit"), F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "match.items"), 256).alias("items_sha256"), (F.size("match.passages") > 0).alias("contaminated"),
        "match.passages")
