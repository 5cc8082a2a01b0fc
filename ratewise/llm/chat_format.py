"""Render conversations as training text that reads back as the same turns.

Every turn is rendered, parsed again with the template's grammar and compared
with its source.  A turn that doesn't come back unchanged holds strings that the
template uses itself; these are escaped, and the turn is tried again.  Texts
without such strings are never altered.

A turn's rendering ends where the next one's begins, so a conversation may be
cut between any two turns.  Turns are range-partitioned by conversation and turn:
a conversation that holds a large share of all rows is rendered by many tasks,
as several parts whose texts follow each other.

Defined cases: a null role or text counts as empty; turns of a conversation
stand in the order of their number (nulls first), equal numbers by role and
text, and repeated rows stay repeated; a null conversation id is one
conversation; roles without markers of their own are named in the text; an empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import arrow_type, packed, rows_of

PART_CHARS = 1 << 20  # a part ends with the turn that reaches this length
BATCH = 64  # parts handed back at a time


@dataclass(frozen=True)
class Template:
    """Markers around the turns of each role.

    No marker may hold a backslash, or the first character of any marker after
    its own first: then no text can complete a marker that follows or precedes it.
    """

    turns: tuple[tuple[str, str, str], ...] = (  # role, opening, closing
        ("system", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "", "</s>"),
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")  # around the name and the text of other roles
    reserved: tuple[str, ...] = ("<s>",)  # further strings that a tokenizer treats as control tokens
    trained: frozenset[str] = frozenset({"assistant"})  # roles whose texts count for the loss

    def __post_init__(self):
        heads = {m[0] for m in self.markers}
        if any(len(m) < 2 or "\\" in m or heads & set(m[1:]) for m in self.markers):
            raise ValueError("markers must be told apart by their first characters, and hold no backslash")
        if sum(not opening for _, opening, _ in self.turns) > 1 or not all(closing for *_, closing in self.turns):
            raise ValueError("one role at most may do without an opening marker, and none without a closing one")

    @cached_property
    def markers(self) -> tuple[str, ...]:
        used = [m for _, *pair in self.turns for m in pair if m] + [*self.named, *self.reserved]
        return tuple(sorted(set(used), key=len, reverse=True))

    @cached_property
    def _marker(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.markers)))

    @cached_property
    def _marker_like(self) -> re.Pattern:
        """The head of a marker with any number of backslashes, before the marker's rest."""
        return re.compile("|".join(rf"{re.escape(m[0])}\\*(?={re.escape(m[1:])})" for m in self.markers))

    @cached_property
    def _by_role(self) -> dict[str, tuple[str, str]]:
        return {role: (opening, closing) for role, opening, closing in self.turns}

    @cached_property
    def _by_opening(self) -> dict[str, tuple[str, str]]:
        return {opening: (role, closing) for role, opening, closing in self.turns}

    def escape(self, text: str) -> str:
        return self._marker_like.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._marker_like.sub(lambda m: m[0].removesuffix("\\"), text)

    def parse(self, rendered: str) -> Iterator[tuple[str, str, int, int]]:
        """Role, text and the text's place of every turn; a ValueError where the grammar is broken."""
        at = 0

        def until(marker: str) -> tuple[str, int, int]:
            nonlocal at
            start, found = at, self._marker.search(rendered, at)
            if found is None or found[0] != marker:
                raise ValueError(f"{marker} expected after character {start}")
            at = found.end()
            return self.unescape(rendered[start : found.start()]), start, found.start()

        while at < len(rendered):
            opened = self._marker.match(rendered, at)
            if opened and opened[0] == self.named[0]:
                at = opened.end()
                role, closing = until(self.named[1])[0], self.named[2]
            elif opened and opened[0] in self._by_opening:
                at = opened.end()
                role, closing = self._by_opening[opened[0]]
            elif "" in self._by_opening:
                role, closing = self._by_opening[""]
            else:
                raise ValueError(f"no turn begins at character {at}")
            yield role, *until(closing)

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """One turn with its markers, and the place of its text in it."""
        name, body = role, text
        while True:
            opening, closing = self._by_role.get(role, (f"{self.named[0]}{name}{self.named[1]}", self.named[2]))
            rendered = opening + body + closing
            try:
                same = [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
            except ValueError:
                same = False
            if same:
                return rendered, len(opening), len(opening) + len(body)
            if (name, body) != (role, text):
                raise ValueError("the template can't render a turn unambiguously")
            name, body = self.escape(role), self.escape(text)


LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _parts(rows: Iterator[tuple], template: Template) -> Iterator[dict]:
    """The parts of sorted (key, turn, role, text) rows; ``whole`` if a conversation can have no other part."""
    first = True
    groups = itertools.groupby(rows, key=lambda r: r[0])
    upcoming = next(groups, None)
    while upcoming is not None:
        key, turns = upcoming
        pieces, spans, size, cut = [], [], 0, first
        for *_, role, text in turns:
            if size >= PART_CHARS:
                yield {"key": key, "text": "".join(pieces), "loss": spans, "whole": False}
                pieces, spans, size, cut = [], [], 0, True
            piece, start, end = template.render(role or "", text or "")
            if role in template.trained:
                spans.append({"start": size + start, "end": size + end})
            pieces.append(piece)
            size += len(piece)
        upcoming, first = next(groups, None), False
        yield {"key": key, "text": "".join(pieces), "loss": spans, "whole": not cut and upcoming is not None}


def format_conversations(turns: DataFrame, template: Template = Template(), key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Training text of every conversation: key, part, text, loss spans (code points, end exclusive), whole.

    Most conversations are one part.  The texts of several parts follow each
    other by ascending ``part``; ``whole`` is false for all that may have
    neighbours.
    """
    schema = pa.schema([("key", arrow_type(turns, key)), ("part", pa.int64()), ("text", pa.string()), ("loss", LOSS), ("whole", pa.bool_())])
    ordered = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key", "turn").sortWithinPartitions("key", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        parts = ({"part": number, **part} for number, part in enumerate(_parts(rows_of(batches), template), first))
        return packed(parts, schema, BATCH)

    kind = turns.schema[key].dataType.simpleString()
    return ordered.mapInArrow(run, f"key {kind}, part long, text string, loss array<struct<start: long, end: long>>, whole boolean")


class _Recovered:
    """Running totals of one conversation that is read back part by part."""

    def __init__(self, key):
        self.key, self.turns, self.trained_chars, self.chars = key, 0, 0, 0
        self.all, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: list[dict], template: Template) -> None:
        self.chars += len(text)
        for role, body, *_ in template.parse(text):
            self.turns += 1
            self.all.update(f"{role}\n{body}\n".encode())
        for span in loss:
            body = template.unescape(text[span["start"] : span["end"]])
            self.trained_chars += len(body)
            self.trained.update(body.encode())

    def row(self) -> dict:
        return {"key": self.key, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(), "loss_chars": self.trained_chars,
                "loss_sha256": self.trained.hexdigest(), "formatted_chars": self.chars}


def read_back(parts: DataFrame, template: Template = Template()) -> DataFrame:
    """What the stored parts hold, per conversation: turns, trained and formatted characters, and digests of both texts.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` the texts under the loss spans.  Only conversations of
    several parts are shuffled; they pass through their task part by part.
    """
    kind = parts.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    fields = pa.schema([("key", arrow_type(parts, "key")), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def recovered(rows: Iterator[tuple]) -> Iterator[dict]:
        for key, group in itertools.groupby(rows, key=lambda r: r[0]):
            totals = _Recovered(key)
            for _, text, loss in group:
                totals.add(text, loss, template)
            yield totals.row()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(recovered(rows_of(batches)), fields)

    whole = parts.where("whole").select("key", "text", "loss").mapInArrow(run, schema)
    cut = parts.where(~F.col("whole")).repartition("key").sortWithinPartitions("key", "part").select("key", "text", "loss")
    return whole.unionByName(cut.mapInArrow(run, schema))

