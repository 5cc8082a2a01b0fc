"""Sentence ends and learned abbreviations on small texts made up for the tests."""

from __future__ import annotations

from ratewise.operators import sentences


def _split(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    known = sentences.abbreviations(sentences.token_counts(df, "t"))
    rows = sentences.split_sentences(df, known, "id", "t").orderBy("id", "sentence_no").collect()
    return {r["abbreviation"] for r in known.collect()}, [tuple(r) for r in rows]


def test_abbreviations_are_learned(spark):
    filler = "the strap broke after a week and the seller sent me another one"
    texts = [f"Dr. Lee bought it in the U.S. for me. {filler}."] * 40 + [f"{filler} so I like it. {filler}"] * 40
    known, rows = _split(spark, texts)
    assert known == {"dr.", "u.s."}
    assert rows[:2] == [(0, 1, "Dr. Lee bought it in the U.S. for me."), (0, 2, f"{filler}.")]


def test_odd_texts(spark):
    _, rows = _split(spark, [None, "", "  \n", "Wait... what?! Yes! no end", "!", "so.. fine.", ". a"])
    assert rows == [(3, 1, "Wait... what?!"), (3, 2, "Yes!"), (3, 3, "no end"), (4, 1, "!"), (5, 1, "so.. fine."),
                    (6, 1, "."), (6, 2, "a")]


def test_every_token_ends_in_a_period(spark):
    known, rows = _split(spark, ["no. no."])
    assert known == set()
    assert rows == [(0, 1, "no."), (0, 2, "no.")]


def test_no_texts(spark):
    assert _split(spark, []) == (set(), [])
