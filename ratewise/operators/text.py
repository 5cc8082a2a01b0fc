"""Text operators over review and catalogue tables.

Normalisation is a projection (see ``ratewise.functions.text``).  Operators
that look across rows -- the distinct-token lemma table and the vocabularies
-- explode words and aggregate them, first per row and then per word, so a
common word costs one partial count per task rather than one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import text as tx
from ratewise.operators.wordlists import WordLists

REVIEW_TEXT = {"text_norm": "reviewText", "summary_norm": "summary"}
PRODUCT_TEXT = {"title_norm": "title", "brand_norm": "brand", "description_norm": "description"}
LIST_COLUMNS = {"description"}


def _cell(df: DataFrame, name: str):
    col = F.col(name)
    if name in LIST_COLUMNS or str(df.schema[name].dataType).startswith("ArrayType"):
        return tx.flatten_text(col)
    return col


def normalize_columns(df: DataFrame, mapping: dict[str, str], words: WordLists) -> DataFrame:
    """Add one normalised column per (output, input) pair; list cells are joined first."""
    return df.withColumns(
        {out: tx.normalize(_cell(df, src), words.stop, words.lexicon, words.exceptions) for out, src in mapping.items()}
    )


def normalize_review_text(reviews: DataFrame, words: WordLists) -> DataFrame:
    return normalize_columns(reviews, REVIEW_TEXT, words).select("review_id", *REVIEW_TEXT)


def normalize_product_text(products: DataFrame, words: WordLists) -> DataFrame:
    return normalize_columns(products, PRODUCT_TEXT, words).select("product_row_id", *PRODUCT_TEXT)


def pool_review_text(reviews: DataFrame, words: WordLists) -> DataFrame:
    normed = normalize_review_text(reviews, words)
    return normed.select("review_id", tx.pool(*[F.col(c) for c in REVIEW_TEXT]).alias("reviewpool"))


def pool_product_text(products: DataFrame, words: WordLists) -> DataFrame:
    normed = normalize_product_text(products, words)
    return normed.select("product_row_id", tx.pool(*[F.col(c) for c in PRODUCT_TEXT]).alias("wordpool"))


def tokens(reviews: DataFrame, column: str = "reviewText") -> DataFrame:
    return reviews.select("review_id", tx.tokenize(F.col(column)).alias("tokens"))


def word_tokens(reviews: DataFrame, words: WordLists, column: str = "reviewText") -> DataFrame:
    return reviews.select("review_id", tx.keep_words(tx.tokenize(F.col(column)), words.stop).alias("tokens"))


def distinct_word_tokens(reviews: DataFrame, words: WordLists, column: str = "reviewText") -> DataFrame:
    """Distinct filtered tokens over all rows: explode, then a partially aggregated distinct."""
    exploded = word_tokens(reviews, words, column).select(F.explode("tokens").alias("token"))
    return exploded.distinct()


def lemmatize_tokens(reviews: DataFrame, words: WordLists, column: str = "reviewText") -> DataFrame:
    """Noun lemma of every distinct filtered token."""
    distinct = distinct_word_tokens(reviews, words, column)
    return distinct.select("token", tx.noun_lemma(F.col("token"), words.lexicon, words.exceptions).alias("lemma"))


def stem_tokens(reviews: DataFrame, words: WordLists, column: str = "reviewText") -> DataFrame:
    """Porter2 stem of every distinct filtered token, computed once per distinct token."""
    from ratewise.functions.stemming import stem_udf

    return distinct_word_tokens(reviews, words, column).select("token", stem_udf(F.col("token")).alias("stem"))


def vocabulary(normed: DataFrame, columns: list[str], rows_name: str) -> DataFrame:
    """Word counts over space-separated normalised columns.

    ``rows_name`` counts rows holding the word.  Each row gives its words and,
    marked, its distinct words, so one shuffle of partial sums per word is all.
    """
    words = F.filter(F.flatten(F.array(*[F.coalesce(F.split(F.col(c), " "), F.array().cast("array<string>"))
                                         for c in columns])), lambda w: F.length(w) > 0)
    def entries(ws, distinct: int):
        return F.transform(ws, lambda w: F.struct(w.alias("word"), F.lit(distinct).alias("distinct")))

    listed = normed.select(words.alias("_words")).select(
        F.inline(F.concat(entries(F.col("_words"), 0), entries(F.array_distinct("_words"), 1))))
    return listed.groupBy("word").agg(
        F.sum(1 - F.col("distinct")).cast("long").alias("n_occurrences"), F.sum("distinct").cast("long").alias(rows_name)
    )


# ---- reference SQL ---------------------------------------------------------
# The same rules in DuckDB's dialect: white space is spelled out as \s plus
# vertical tab, next line and the Unicode separator classes.

_SPLIT_SQL = "'[\\s\\x{0B}\\x{85}\\p{Z},;:!?()\\[\\]{}<>\"@#$%&*]+|\\.{2,}|--'"
_TRAIL_SQL = "'(n''t|''s|''m|''d|''ll|''re|''ve)?[.'']*$'"


def _tokens_sql(cell: str) -> str:
    return (f"list_filter(list_transform(regexp_split_to_array(lower({cell}), {_SPLIT_SQL}), "
            f"lambda p: regexp_replace(p, {_TRAIL_SQL}, '')), lambda t: length(t) > 0)")


_RULES_SQL = ", ".join(f"('{s}', '{r}')" for s, r in tx.NOUN_SUFFIX_RULES)


def _lemma_ctes(tokens: str) -> str:
    """CTEs cand, best, lem over a CTE ``tokens`` holding distinct ``token`` values."""
    return f"""
     rules(suf, rep) AS (VALUES {_RULES_SQL}),
     cand AS (
       SELECT token, token AS c FROM {tokens}
       UNION ALL SELECT t.token, e.lemma FROM {tokens} t JOIN noun_exceptions e ON e.form = t.token
       UNION ALL SELECT t.token, left(t.token, length(t.token) - length(r.suf)) || r.rep
       FROM {tokens} t, rules r
       WHERE ends_with(t.token, r.suf) AND t.token NOT IN (SELECT form FROM noun_exceptions)),
     best AS (SELECT token, first(c ORDER BY length(c), c) AS c FROM cand
              WHERE c IN (SELECT lemma FROM noun_lexicon) GROUP BY token),
     lem AS (SELECT t.token, coalesce(b.c, t.token) AS lemma FROM {tokens} t LEFT JOIN best b USING (token))"""


def _normalized_cells_sql(cells: str, before: str = "") -> str:
    """cells(id, col, v) -> normalised strings per (id, col); null cell stays null.

    ``before`` holds further CTEs (ending in a comma) that ``cells`` may use.
    """
    return f"""
WITH {before} cells AS ({cells}),
     tok AS (SELECT id, col, v, {_tokens_sql('v')} AS tokens FROM cells),
     pos AS (SELECT id, col, unnest(tokens) AS token, unnest(range(len(tokens))) AS i FROM tok),
     kept AS (SELECT * FROM pos WHERE regexp_matches(token, '^\\p{{L}}+$')
              AND token NOT IN (SELECT word FROM stop_words)),
     toks AS (SELECT DISTINCT token FROM kept),{_lemma_ctes('toks')},
     agg AS (SELECT id, col, string_agg(lemma, ' ' ORDER BY i) AS s FROM kept JOIN lem USING (token) GROUP BY ALL),
     normed AS (SELECT tok.id, tok.col, CASE WHEN tok.v IS NULL THEN NULL ELSE coalesce(agg.s, '') END AS s
                FROM tok LEFT JOIN agg USING (id, col))"""


_REVIEW_CELLS = ("SELECT review_id AS id, 'text' AS col, reviewText AS v FROM reviews "
                 "UNION ALL SELECT review_id, 'summary', summary FROM reviews")
_PRODUCT_CELLS = ("SELECT product_row_id AS id, 'title' AS col, title AS v FROM products "
                  "UNION ALL SELECT product_row_id, 'brand', brand FROM products "
                  "UNION ALL SELECT product_row_id, 'description', "
                  "array_to_string(list_filter(description, lambda x: x IS NOT NULL), ' ') FROM products")

_REVIEW_NORM_SQL = _normalized_cells_sql(_REVIEW_CELLS) + """
SELECT id AS review_id, max(s) FILTER (WHERE col = 'text') AS text_norm,
       max(s) FILTER (WHERE col = 'summary') AS summary_norm
FROM normed GROUP BY id"""

_PRODUCT_NORM_SQL = _normalized_cells_sql(_PRODUCT_CELLS) + """
SELECT id AS product_row_id, max(s) FILTER (WHERE col = 'title') AS title_norm,
       max(s) FILTER (WHERE col = 'brand') AS brand_norm,
       max(s) FILTER (WHERE col = 'description') AS description_norm
FROM normed GROUP BY id"""

FLATTEN_TEXT_SQL = """
SELECT product_row_id, array_to_string(list_filter(description, lambda x: x IS NOT NULL), ' ') AS description_text
FROM products
"""

TOKENIZE_TEXT_SQL = f"SELECT review_id, {_tokens_sql('reviewText')} AS tokens FROM reviews"

FILTER_TOKENS_SQL = f"""
WITH tok AS (SELECT review_id, {_tokens_sql('reviewText')} AS tokens FROM reviews),
     pos AS (SELECT review_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS i FROM tok),
     kept AS (SELECT review_id, list(token ORDER BY i) AS tokens FROM pos
              WHERE regexp_matches(token, '^\\p{{L}}+$') AND token NOT IN (SELECT word FROM stop_words)
              GROUP BY review_id)
SELECT tok.review_id, CASE WHEN tok.tokens IS NULL THEN NULL ELSE coalesce(kept.tokens, []::VARCHAR[]) END AS tokens
FROM tok LEFT JOIN kept USING (review_id)
"""

LEMMATIZE_TOKENS_SQL = f"""
WITH toks AS (
  SELECT DISTINCT token FROM (SELECT unnest({_tokens_sql('reviewText')}) AS token FROM reviews)
  WHERE regexp_matches(token, '^\\p{{L}}+$') AND token NOT IN (SELECT word FROM stop_words)),{_lemma_ctes('toks')}
SELECT token, lemma FROM lem
"""

NORMALIZE_REVIEW_TEXT_SQL = _REVIEW_NORM_SQL

NORMALIZE_PRODUCT_TEXT_SQL = _PRODUCT_NORM_SQL

POOL_REVIEW_TEXT_SQL = f"""
SELECT review_id, coalesce(text_norm, '') || ' ' || coalesce(summary_norm, '') AS reviewpool
FROM ({_REVIEW_NORM_SQL})
"""

POOL_PRODUCT_TEXT_SQL = f"""
SELECT product_row_id,
       coalesce(title_norm, '') || ' ' || coalesce(brand_norm, '') || ' ' || coalesce(description_norm, '') AS wordpool
FROM ({_PRODUCT_NORM_SQL})
"""


def _vocabulary_sql(normalized: str, row_id: str, cols: list[str], rows_name: str) -> str:
    words = " UNION ALL ".join(f"SELECT {row_id} AS id, unnest(string_split({c}, ' ')) AS word FROM n" for c in cols)
    return f"""
WITH n AS ({normalized}),
     w AS (SELECT * FROM ({words}) WHERE length(word) > 0)
SELECT word, count(*) AS n_occurrences, count(DISTINCT id) AS {rows_name} FROM w GROUP BY word
"""


REVIEW_VOCABULARY_SQL = _vocabulary_sql(_REVIEW_NORM_SQL, "review_id", list(REVIEW_TEXT), "n_reviews")

PRODUCT_VOCABULARY_SQL = _vocabulary_sql(_PRODUCT_NORM_SQL, "product_row_id", list(PRODUCT_TEXT), "n_products")
