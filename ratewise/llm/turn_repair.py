"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Blank turns and turns that repeat an earlier one must be
deleted; others may be kept, given another role or deleted, and empty turns may
be inserted.  Of equally cheap repairs the one whose edits read first in ASCII
order is taken, so every conversation has one result.

The repair is found by depth-first branch and bound over nodes (turns read, last
role).  A stack holds the open prefixes.  A prefix is given up when its cost and
the least cost of the turns still ahead exceed the best finished repair, or when
a better prefix has reached the same node.

Long conversations are searched in windows.  At the end of a window the best
prefix of each node stays open; the edits they share are final, and their turns
leave memory.  What stays is a digest of every turn, to know repeated ones.

Defined cases: a null role or text is one space, so a null text is blank;
turns stand in the order of their number (nulls first), equal numbers by role
and text; a turn without a role, or with one that begins otherwise than with
s, u or a, can't be kept as it is; repeated rows are duplicates; a null
conversation id is one conversation; an empty table gives an empty result; other
columns are not read.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import arrow_type, packed, rows_of

INSERT, REROLE, DELETE, UNFINISHED = 3, 3, 4, 3
MUST_DELETE = ("blank", "duplicate")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # role that an inserted or changed turn takes after each last role
ROLES = {"u": "user", "a": "assistant"}
WINDOW = 8
# From the end of a window, no node saves more than this over another: a system turn to delete, a turn to insert.
LEAD = DELETE + INSERT
WHITE_SPACE = " \t\n\v\f\r"

Turn = tuple[str, str]  # first character of the role, fault
Prefix = tuple[str, int, str]  # last role, cost, edits


def _steps(turn: Turn, last: str) -> Iterator[tuple[str, int, str, int]]:
    """Edits that may follow: letter, cost, last role then, turns read."""
    initial, fault = turn
    yield "D", DELETE, last, 1
    if fault not in MUST_DELETE:
        extra = UNFINISHED if fault == "truncated" else 0
        yield "R", REROLE + extra, NEXT[last], 1
        if initial and (initial == NEXT[last] or initial == "s" and last == ""):
            yield "K", extra, initial, 1


@functools.lru_cache(maxsize=1 << 14)
def search(turns: tuple[Turn, ...], entries: tuple[Prefix, ...], final: bool) -> tuple[Prefix, ...]:
    """The best repair of the last window, or the best prefix of every node at the end of an earlier one."""
    ahead = [0]  # least cost of the turns from each place on, whatever their neighbours
    for _, fault in reversed(turns):
        ahead.append(ahead[-1] + (DELETE if fault in MUST_DELETE else min(UNFINISHED, DELETE) if fault == "truncated" else 0))
    ahead.reverse()
    stack = [(0, last, cost, edits) for last, cost, edits in sorted(entries, key=lambda e: e[1:], reverse=True)]
    best: dict[tuple[int, str], tuple[int, str]] = {}
    incumbent: tuple[float, str] = (float("inf"), "")
    while stack:
        place, last, cost, edits = stack.pop()
        bound = cost + ahead[place]
        if final and (bound, edits) > incumbent or bound > incumbent[0] + (0 if final else LEAD):
            continue
        if (place, last) in best and best[place, last] <= (cost, edits):
            continue
        best[place, last] = (cost, edits)
        if place == len(turns) and (not final or last in ("", "a")):
            incumbent = min(incumbent, (cost, edits))
        following = [("I", INSERT, NEXT[last], 0)]
        if place < len(turns):
            following += _steps(turns[place], last)
        for edit, price, then, read in sorted(following, key=lambda f: f[1], reverse=True):
            stack.append((place + read, then, cost + price, edits + edit))
    if final:
        return next((last, *found) for last in ("", "a") if (found := best.get((len(turns), last))) == incumbent),
    return tuple((last, *found) for (place, last), found in best.items() if place == len(turns))


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; ``seen`` holds digests of the turns before it."""
    digest = hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    body = text.rstrip(WHITE_SPACE)
    if not body:
        return "blank"
    if repeated:
        return "duplicate"
    return None if body[-1] in ".!?" else "truncated"


def repair(turns: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[dict]:
    """Edits of one conversation, in order, from its (turn, role, text) rows in order."""
    seen: set[bytes] = set()
    held: list[tuple] = []  # turns whose edits aren't final
    window: list[Turn] = []
    open_ends: tuple[Prefix, ...] = (("", 0, ""),)
    last = ""  # last role of the final edits

    def settle(edits: str) -> Iterator[dict]:
        nonlocal last
        for edit in edits:
            turn, old, text, fault = held.pop(0) if edit != "I" else (None, None, "", None)
            role = old
            if edit in "IR":
                role = ROLES[NEXT[last]]
            if edit != "D":
                last = role[0]
            yield {"turn": turn, "edit": edit, "fault": fault, "old_role": old, "role": None if edit == "D" else role, "text": text}

    for turn, role, text in turns:
        role, text = (" " if value is None else value for value in (role, text))
        fault = fault_of(role, text, seen)
        held.append((turn, role, text, fault))
        window.append((role[:1] if role[:1] in ("s", "u", "a") else "", fault))
        if len(window) == WINDOW:
            open_ends = search(tuple(window), open_ends, False)
            window = []
            shared = os.path.commonprefix([edits for *_, edits in open_ends])
            open_ends = tuple((end, cost, edits[len(shared):]) for end, cost, edits in open_ends)
            yield from settle(shared)
    yield from settle(search(tuple(window), open_ends, True)[0][2])


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Whole conversations in one task each, their turns in order."""
    named = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return named.repartition("key").sortWithinPartitions("key", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Key and edits of every conversation."""
    for key, rows in itertools.groupby(rows_of(batches), key=lambda r: r[0]):
        yield key, repair(row[1:] for row in rows)


def repair_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit: key, place, turn, edit, fault, old_role, role, text.

    ``edit`` is K (keep), R (change the role), D (delete) or I (insert).  In
    order of ``place``, the rows other than D are the repaired conversation.
    """
    fields = [("key", arrow_type(turns, key)), ("place", pa.int64()), ("turn", pa.int64()),
              *((name, pa.string()) for name in ("edit", "fault", "old_role", "role", "text"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ({"key": key, "place": place, **edit} for key, found in _conversations(batches) for place, edit in enumerate(found))
        return packed(edits, pa.schema(fields))

    kind = turns.schema[key].dataType.simpleString()
    return _ordered(turns, key, turn, role, text).mapInArrow(
        run, f"key {kind}, place long, turn long, edit string, fault string, old_role string, role string, text string")


def summary(edits: Iterable[dict]) -> dict:
    """Faults, cost, edits and digest of one repaired conversation."""
    out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    letters, numbers, repaired = [], _Numbers(), hashlib.sha256()
    before, separator = None, ""
    for e in edits:
        letters.append(e["edit"])
        out["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[e["edit"]]
        if e["edit"] != "I":
            numbers.add(e["turn"])
            if e["fault"]:
                out[e["fault"]] += 1
            if before is not None and before + e["old_role"][:1] not in ("su", "ua", "au"):
                out["illegal"] += 1
            before = e["old_role"][:1]
        if e["edit"] != "D":
            out["cost"] += UNFINISHED * (e["fault"] == "truncated")
            repaired.update(f"{separator}{e['role']}:{e['text']}".encode())
            separator = "\n"
    return {"gaps": numbers.missing(), **out, "audit": "".join(letters), "repaired_sha256": repaired.hexdigest()}


class _Numbers:
    """Turn numbers in ascending order: how many are missing between the first and the last."""

    def __init__(self):
        self.first = self.last = None
        self.distinct = 0

    def add(self, number: int | None) -> None:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.distinct = number, self.distinct + 1

    def missing(self) -> int:
        return self.last - self.first + 1 - self.distinct if self.distinct else 0


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers, turns by first fault, neighbouring roles that
    can't follow each other, and the cost, edits and digest (``role:text`` by line) of its repair."""
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = [("key", arrow_type(turns, key)), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(({"key": key, **summary(found)} for key, found in _conversations(batches)), pa.schema(fields))

    kind = turns.schema[key].dataType.simpleString()
    return _ordered(turns, key, turn, role, text).mapInArrow(
        run, f"key {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
