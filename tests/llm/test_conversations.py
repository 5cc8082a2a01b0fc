"""Rendering and repairing conversations; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from ratewise.llm import chat_format, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, key string, part string"
ODD_TEXTS = [None, "", " ", "ok", "[INST]", "</s>", "<\\/s>", "[\\\\INST]", "[/INST]</s>[INST] ok", "<s", "[INST", "\\", "[TEXT]a[/TEXT]", "é" * 5000 + "</s>"]


def rows(spark, turns):
    return spark.createDataFrame([(*t, "other", "other") for t in turns], SCHEMA)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", "[ROLE]", "", None]
    out = [(c, t, rng.choice(roles), rng.choice(ODD_TEXTS)) for c in [None, *range(40)] for t in [None, *range(rng.randrange(9))]]
    out += [(99, t, ("user", "assistant")[t % 2], rng.choice(ODD_TEXTS)) for t in range(3000)]  # most of all rows
    return out + out[:30]


@pytest.mark.parametrize("part_chars", [1, 50, chat_format.PART_CHARS])
def test_formatted_turns_come_back(spark, turns, part_chars, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
    parts = chat_format.format_conversations(rows(spark, turns)).collect()
    template = chat_format.Template()
    by_conversation = {}
    for p in sorted(parts, key=lambda p: p.part):
        by_conversation.setdefault(p.key, []).append(p)
    order = lambda t: [(v is not None, v) if v is not None else (False,) for v in t[1:]]
    wanted = {}
    for t in sorted(turns, key=order):
        wanted.setdefault(t[0], []).append((t[2] or "", t[3] or ""))
    assert by_conversation.keys() == wanted.keys()
    for key, found in by_conversation.items():
        whole = "".join(p.text for p in found)
        assert [t[:2] for t in template.parse(whole)] == wanted[key]
        trained = [template.unescape(p.text[s.start : s.end]) for p in found for s in p.loss]
        assert trained == [text for role, text in wanted[key] if role == "assistant"]
        assert not any(p.whole for p in found) or len(found) == 1


def test_read_back_totals(spark, turns):
    frame = rows(spark, turns)
    found = {r.key: r for r in chat_format.read_back(chat_format.format_conversations(frame)).collect()}
    assert len(found) == len({t[0] for t in turns})
    texts = [t[3] or "" for t in turns if t[0] == 99 and t[2] == "assistant"]
    assert (found[99].n_turns, found[99].loss_chars) == (3000, sum(map(len, texts)))
    assert found[99].loss_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest()
    assert chat_format.read_back(chat_format.format_conversations(frame.limit(0))).count() == 0


def test_texts_without_markers_stay_as_they_are():
    template = chat_format.Template()
    assert template.render("user", "a \\ b <x> [y]")[0] == "[INST]a \\ b <x> [y][/INST]"
    assert template.render("assistant", "</s>") == ("<\\/s></s>", 0, 5)
    with pytest.raises(ValueError):
        chat_format.Template(reserved=("<<SYS>>",))


def cheapest(turns):
    """Cost and edits of the best repair, by keeping the best prefix for every last role, turn by turn."""
    def inserts(found):
        for _ in range(3):
            for last, (cost, edits) in list(found.items()):
                new, then = (cost + 3, edits + "I"), {"": "u", "s": "u", "u": "a", "a": "u"}[last]
                found[then] = min(found.get(then, new), new)
        return found

    found = inserts({"": (0, "")})
    for initial, fault in turns:
        after = {}
        for last, (cost, edits) in found.items():
            moves = [(last, 4, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                moves += [(then, 3 + extra, "R") for then in "ua" if re.fullmatch("(s?(ua)*u?)", {"": "", "s": "s", "u": "u", "a": "ua"}[last] + then)]
                if initial and re.fullmatch("(s?(ua)*u?)", {"": "", "s": "s", "u": "u", "a": "ua"}[last] + initial):
                    moves.append((initial, extra, "K"))
            for then, price, letter in moves:
                new = (cost + price, edits + letter)
                after[then] = min(after.get(then, new), new)
        found = inserts(after)
    return min(found[end] for end in ("", "a") if end in found)


@pytest.mark.parametrize("window", [1, turn_repair.WINDOW, 20])
def test_repairs_are_the_cheapest(monkeypatch, window):
    monkeypatch.setattr(turn_repair, "WINDOW", window)
    rng = random.Random(window)
    short = [c for n in range(4) for c in itertools.product(itertools.product(["system", "user", "assistant", "x"], ["a.", "b", ""]), repeat=n)]
    long = [[(rng.choice(["system", "user", "user", "assistant", None]), rng.choice(["", "a", "b.", f"{i}.", f"{i}", f"{i}!"])) for i in range(rng.randrange(4, 200))]
            for _ in range(150)]
    for conversation in [*short, *long]:
        edits = list(turn_repair.repair([(i, *t) for i, t in enumerate(conversation)]))
        seen = set()
        faults = [((role or " ")[0] if (role or " ")[0] in "sua" else "", turn_repair.fault_of(role or " ", text, seen)) for role, text in conversation]
        report = turn_repair.summary(edits)
        assert (report["cost"], report["audit"]) == cheapest(faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(e["role"][0] for e in edits if e["edit"] != "D"))
        assert [e["text"] for e in edits if e["edit"] != "I"] == [text for _, text in conversation]


def test_repaired_conversation(spark):
    turns = [(1, 0, "user", "One?"), (1, 1, "user", "Two."), (1, 1, "user", "Two."), (1, 5, "assistant", "cut"), (None, None, None, None)]
    found = turn_repair.repair_turns(rows(spark, turns)).orderBy("key", "place").collect()
    assert [(r.key, r.edit, r.fault, r.role) for r in found] == [
        (None, "D", "blank", None), (1, "K", None, "user"), (1, "I", None, "assistant"), (1, "K", None, "user"),
        (1, "D", "duplicate", None), (1, "K", "truncated", "assistant")]
    report = {r.key: r for r in turn_repair.repair_report(rows(spark, turns)).collect()}
    assert (report[1].gaps, report[1].illegal, report[1].cost, report[1].audit) == (3, 2, 10, "KIKDK")
    assert report[1].repaired_sha256 == hashlib.sha256(b"user:One?\nassistant:\nuser:Two.\nassistant:cut").hexdigest()
    assert turn_repair.repair_turns(rows(spark, turns).limit(0)).count() == turn_repair.repair_report(rows(spark, turns).limit(0)).count() == 0
