"""Sentences of review texts, with abbreviations learned from the texts themselves.

A period ends a sentence unless its word is an abbreviation.  An abbreviation is
a short word that nearly always carries its period, more often than the share of
all tokens that end in one would explain; the score is a log-likelihood ratio,
weighted by the number of periods in the word and lowered for long words and for
every use without the period.

Tokens are counted by partial sums, so a common word costs one row per task.  Texts
are first cut at every possible end; only the cut's last word meets the abbreviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_SCORE = 0.3
KEPT_SHARE = 0.99   # share of an abbreviation's uses that carry the period

WHITE_SPACE = r"(?U)\s+"
DOTTED_WORD = r"^\p{L}+(\.\p{L}+)*\.?$"   # letters with single periods between them
POSSIBLE_END = r"(?<=[.!?])(?<!\.\.) "    # an ellipsis ends nothing


def _spaced(text: Column) -> Column:
    """The tokens of a text, joined by single spaces."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE, " "))


def token_counts(texts: DataFrame, text: str) -> DataFrame:
    """(stem, dotted, plain): uses of every word with and without a final period, in lower case.

    The row with a null stem counts all tokens that are no words.
    """
    tokens = texts.select(F.explode(F.split(_spaced(F.col(text)), " ")).alias("_t")).where(F.length("_t") > 0)
    lowered = tokens.select(F.lower("_t").alias("_t"))
    ends = F.col("_t").endswith(".")
    stem = F.when(F.col("_t").rlike(DOTTED_WORD), F.regexp_replace("_t", r"\.$", ""))
    return lowered.groupBy(stem.alias("stem")).agg(F.count_if(ends).alias("dotted"), F.count_if(~ends).alias("plain"))


def abbreviations(counts: DataFrame) -> DataFrame:
    """(abbreviation, score) of the words that keep their period, from stored ``token_counts``."""
    share = counts.select(F.sum("dotted") / F.sum(F.col("dotted") + F.col("plain"))).scalar()
    letters = F.length(F.replace("stem", F.lit("."))).cast("double")
    periods = F.length("stem") + 1 - letters
    kept = F.col("dotted") * F.log(F.try_divide(F.lit(KEPT_SHARE), share))
    # Without any use that lacks a period the share may be 1, and the second term is 0.
    lost = F.col("plain") * F.coalesce(F.log(F.try_divide(F.lit(1 - KEPT_SHARE), 1 - share)), F.lit(0.0))
    score = 2 * (kept + lost) * periods * F.exp(-letters) * F.pow(letters, -F.col("plain"))
    scored = counts.where(F.col("stem").isNotNull() & (F.col("dotted") > 0))
    return scored.select(F.concat("stem", F.lit(".")).alias("abbreviation"), score.alias("score")).where(F.col("score") >= LEAST_SCORE)


def split_sentences(texts: DataFrame, known: DataFrame, row_id: str, text: str) -> DataFrame:
    """(``row_id``, sentence_no, sentence) for the sentences of every text; texts without tokens give no row.

    ``known`` holds abbreviations.  Spark broadcasts it while it is small and shuffles otherwise.
    """
    cut = texts.select(row_id, F.posexplode(F.split(_spaced(F.col(text)), POSSIBLE_END)).alias("_piece", "_text"))
    last = F.lower(F.regexp_extract("_text", r"[^ ]+$", 0))
    pieces = cut.where(F.length("_text") > 0).withColumn("abbreviation", last)
    marked = pieces.join(known.select("abbreviation", F.lit(0).alias("_ends")), "abbreviation", "left")
    earlier = Window.partitionBy(row_id).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    numbered = marked.withColumn("sentence_no", (1 + F.coalesce(F.sum(F.coalesce("_ends", F.lit(1))).over(earlier), F.lit(0))).cast("int"))
    joined = F.sort_array(F.collect_list(F.struct("_piece", "_text")))
    return numbered.groupBy(row_id, "sentence_no").agg(F.array_join(joined.getField("_text"), " ").alias("sentence"))


SPLIT_SENTENCES_SQL = r"""
WITH tok AS (SELECT review_id, list_filter(regexp_split_to_array(reviewText, '[\s\x{0B}\x{85}\p{Z}]+'), lambda t: length(t) > 0) AS tokens
             FROM reviews),
     pos AS (SELECT review_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS i FROM tok),
     cnt AS (SELECT lower(token) AS token, count(*) AS n FROM pos GROUP BY ALL),
     q AS (SELECT sum(n) FILTER (WHERE ends_with(token, '.')) / sum(n) AS q FROM cnt),
     cand AS (SELECT c.token, c.n AS w, coalesce(o.n, 0) AS o, length(replace(c.token, '.', '')) AS m,
                     length(c.token) - length(replace(c.token, '.', '')) AS p
              FROM cnt c LEFT JOIN cnt o ON o.token || '.' = c.token
              WHERE regexp_full_match(c.token, '\p{L}+(\.\p{L}+)*\.')),
     abbr AS (SELECT token FROM cand, q
              WHERE 2 * (w * ln(0.99 / q) + CASE WHEN o > 0 THEN o * ln(0.01 / (1 - q)) ELSE 0 END)
                    * p * exp(-m) * pow(m, -o) >= 0.3),
     ends AS (SELECT *, regexp_matches(token, '[.!?]$') AND NOT ends_with(token, '..')
                        AND lower(token) NOT IN (SELECT token FROM abbr) AS is_end FROM pos),
     num AS (SELECT *, 1 + coalesce(sum(CAST(is_end AS INT)) OVER (
                 PARTITION BY review_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sentence_no FROM ends)
SELECT review_id, CAST(sentence_no AS INT) AS sentence_no, string_agg(token, ' ' ORDER BY i) AS sentence
FROM num GROUP BY ALL
"""
