"""Text normalisation as column expressions.

A cell is normalised in this order: flatten a list cell, lowercase, split into
tokens, keep alphabetic non-stop-word tokens, map each token to its noun
lemma, and join with single spaces.  Everything is a built-in higher-order
expression, so normalising a column is a narrow, shuffle-free projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token boundaries: runs of white space (any Unicode white space, via (?U)) or
# these punctuation marks, a run of two or more dots, or a double hyphen.
SPLIT_PATTERN = r"(?U)[\s,;:!?()\[\]{}<>" + '"' + r"@#$%&*]+|\.{2,}|--"

# Removed from the end of each token: an optional English contraction ending
# followed by any trailing dots and apostrophes.
TRAILING_PATTERN = r"(n't|'s|'m|'d|'ll|'re|'ve)?[.']*$"

# A kept token consists of letters only, in any script.
WORD_PATTERN = r"^\p{L}+$"

# Noun plural endings and their singular replacements, each applied once.
NOUN_SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def flatten_text(col: Column) -> Column:
    """Join a list of strings with single spaces, skipping null elements; null stays null."""
    return F.array_join(col, " ")


def tokenize(text: Column) -> Column:
    """Lowercase and split into tokens with contraction endings removed; empty tokens dropped."""
    pieces = F.split(F.lower(text), SPLIT_PATTERN)
    # Only a token holding an apostrophe or ending in a dot can change.
    stripped = F.transform(
        pieces,
        lambda p: F.when(p.contains("'") | p.endswith("."), F.regexp_replace(p, TRAILING_PATTERN, "")).otherwise(p),
    )
    return F.filter(stripped, lambda t: F.length(t) > 0)


def keep_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Keep letter-only tokens that are not stop words, in order and with repeats."""
    stop = sorted(set(stop_words))
    if stop:
        return F.filter(tokens, lambda t: t.rlike(WORD_PATTERN) & ~t.isin(stop))
    return F.filter(tokens, lambda t: t.rlike(WORD_PATTERN))


def noun_candidates(token: Column, exceptions: Mapping[str, str]) -> Column:
    """The token itself plus its listed irregular lemma, or else its suffix rewrites."""
    rewrites = [
        F.when(token.endswith(suffix), F.concat(token.substr(F.lit(1), F.length(token) - F.lit(len(suffix))), F.lit(repl)))
        for suffix, repl in NOUN_SUFFIX_RULES
    ]
    regular = F.array(token, *rewrites)
    if not exceptions:
        return regular
    forms = sorted(exceptions)
    table = F.map_from_arrays(F.lit(forms), F.lit([exceptions[f] for f in forms]))
    return F.when(F.map_contains_key(table, token), F.array(token, F.try_element_at(table, token))).otherwise(regular)


def noun_lemma(token: Column, lexicon: Iterable[str], exceptions: Mapping[str, str]) -> Column:
    """The shortest candidate found in the lexicon (ties: smallest string), else the token."""
    known = sorted(set(lexicon))
    if not known:
        return token
    present = F.filter(noun_candidates(token, exceptions), lambda c: c.isNotNull() & c.isin(known))
    best = F.array_min(F.transform(present, lambda c: F.struct(F.length(c).alias("n"), c.alias("w"))))
    return F.coalesce(best.getField("w"), token)


def normalize(text: Column, stop_words: Iterable[str], lexicon: Iterable[str], exceptions: Mapping[str, str]) -> Column:
    """Normalise one string cell; null stays null and no surviving token gives ''."""
    words = keep_words(tokenize(text), stop_words)
    known = sorted(set(lexicon))
    exc = dict(exceptions)
    lemmas = F.transform(words, lambda t: noun_lemma(t, known, exc)) if known else words
    return F.array_join(lemmas, " ")


def pool(*cols: Column) -> Column:
    """Join cells with single spaces, a null taken as '' so every separator stays."""
    return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])
