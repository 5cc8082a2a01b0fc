"""Stop words, noun lexicon and irregular plurals as bounded, driver-side sets.

The three word lists are fixed dictionaries whose size does not grow with the
review data.  Like MLlib's ``StopWordsRemover``, the normaliser takes them as
parameters and embeds them in the expressions as hash-set literals, which
keeps normalisation a narrow projection with no shuffle.  The size is checked
before anything is collected; a list above the bound is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ENTRIES = 250_000


def _bounded(df: DataFrame, cols: list[str], bound: int) -> list:
    rows = df.select(*cols).where(F.col(cols[0]).isNotNull()).limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"word list over {bound} entries; normalisation embeds it as a literal set")
    return rows


@dataclass(frozen=True)
class WordLists:
    """Stop words, known noun lemmas and irregular plural forms (form to lemma)."""

    stop: tuple[str, ...] = ()
    lexicon: tuple[str, ...] = ()
    exceptions: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, stop_words: DataFrame, noun_lexicon: DataFrame, noun_exceptions: DataFrame,
                    bound: int = MAX_ENTRIES) -> "WordLists":
        stop = tuple(sorted({r[0] for r in _bounded(stop_words, ["word"], bound)}))
        lexicon = tuple(sorted({r[0] for r in _bounded(noun_lexicon, ["lemma"], bound)}))
        exceptions = {r[0]: r[1] for r in _bounded(noun_exceptions, ["form", "lemma"], bound) if r[1] is not None}
        return cls(stop, lexicon, exceptions)

    @classmethod
    def from_folder(cls, tables) -> "WordLists":
        return cls.from_tables(tables.stop_words, tables.noun_lexicon, tables.noun_exceptions)
