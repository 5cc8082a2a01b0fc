"""TF-IDF with a smoothed idf and unit-length rows.

Terms are maximal runs of two or more letters, digits or underscores after
Unicode lowercasing.  ``tf`` is the raw count, ``idf = ln((1 + N) / (1 + df)) + 1``
and each document's weights are divided by their L2 norm.  Vocabulary index
is the term's place in code-point order.

Plan: bring the texts of a document together, which are smaller than their
terms would be, explode the terms and count them in place; count documents per
term from each document's distinct terms, which shuffles one partial count per
task and term; join the per-document counts to the vocabulary, the commonest
terms by broadcast; then normalise per document.  A document is never split, and
never grows beyond its own text.  The number of tasks grows with the documents
and their terms, so that the memory of a task does not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.ranking import add_positions
from ratewise.operators.skew import join_per_key, spread_by

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
DOCS_PER_TASK = 20_000
TERMS_PER_TASK = 500_000  # each counted once per document


def terms_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0)


def term_counts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, term, tf) for every term present in a document."""
    return (
        spread_by(docs.select(doc_id, text), doc_id, docs.count(), DOCS_PER_TASK)
        .select(doc_id, F.explode(terms_of(F.col(text))).alias("term"))
        .groupBy(doc_id, "term").agg(F.count(F.lit(1)).alias("tf"))
    )


@dataclass
class TfidfModel:
    """A fitted vocabulary: term, term_index, df, idf; and the document count N."""

    vocabulary: DataFrame
    n_docs: Column


def fit(docs: DataFrame, text: str, indexed: bool = True, counts: DataFrame | None = None) -> TfidfModel:
    """Fit vocabulary and idf; every document counts towards N, those without terms included.

    ``indexed=False`` leaves out ``term_index``, which costs a global ordering
    of the vocabulary that long-format outputs never use.  Stored ``term_counts``
    of the same documents save reading the texts again.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    distinct = counts if counts is not None else docs.select(
        F.explode(F.array_distinct(terms_of(F.col(text)))).alias("term"))
    df_terms = distinct.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf")
    if not indexed:
        return TfidfModel(df_terms.select("term", F.col("df").cast("long").alias("df"), idf), n_docs)
    vocab = add_positions(df_terms, [F.col("term").asc()], name="_pos").select(
        "term",
        (F.col("_pos") - 1).cast("int").alias("term_index"),
        F.col("df").cast("long").alias("df"),
        idf,
    )
    return TfidfModel(vocab, n_docs)


def weigh(counts: DataFrame, vocabulary: DataFrame, doc_id: str) -> DataFrame:
    """(doc_id, term, term_index, tf, weight) with weights of each document scaled to unit length.

    Terms outside the vocabulary are ignored.
    """
    index = ["term_index"] if "term_index" in vocabulary.columns else []
    joined = join_per_key(counts, vocabulary.select("term", *index, "idf", "df"), "term", "df", doc_id, TERMS_PER_TASK).withColumn(
        "_w", F.col("tf") * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(doc_id)))
    return joined.select(doc_id, "term", *index, F.col("tf").cast("long").alias("tf"),
                         (F.col("_w") / norm).alias("weight"))


def sparse_vectors(docs: DataFrame, weights: DataFrame, doc_id: str) -> DataFrame:
    """Attach ``terms`` (ascending term indices) and aligned ``weights`` to every document.

    A document without terms gets two empty arrays.
    """
    packed = weights.groupBy(doc_id).agg(
        F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias("_entries")
    )
    out = docs.join(packed, doc_id, "left")
    empty_i = F.array().cast("array<int>")
    empty_w = F.array().cast("array<double>")
    return out.withColumn("terms", F.coalesce(F.col("_entries.term_index"), empty_i)).withColumn(
        "weights", F.coalesce(F.col("_entries.weight"), empty_w)
    ).drop("_entries")


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """The k terms with the most occurrences, ties to the smaller term; bounded by k."""
    totals = counts.groupBy("term").agg(F.sum("tf").alias("occurrences"))
    return totals.orderBy(F.desc("occurrences"), F.asc("term")).limit(k).select("term")


def _tfidf_sql(docs: str, applied: str | None = None, top_k: int | None = None) -> str:
    """Reference SQL for TF-IDF over ``docs`` (review_id, t); vectors of ``applied`` (default: the same)."""
    applied = applied or docs
    kept = "" if top_k is None else (
        f", kept AS (SELECT term FROM tf GROUP BY term ORDER BY sum(tf) DESC, term LIMIT {top_k})"
    )
    keep_filter = "" if top_k is None else " AND a.term IN (SELECT term FROM kept)"
    return f"""
WITH docs AS ({docs}), adocs AS ({applied}),
     n AS (SELECT count(*) AS n FROM docs),
     tf AS (SELECT review_id, term, count(*) AS tf
            FROM (SELECT review_id, unnest(regexp_extract_all(lower(t), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM docs)
            GROUP BY ALL),
     atf AS (SELECT review_id, term, count(*) AS tf
             FROM (SELECT review_id, unnest(regexp_extract_all(lower(t), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM adocs)
             GROUP BY ALL),
     voc AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df,
                    ln((1 + n) / (1 + df)) + 1 AS idf
             FROM (SELECT term, count(*) AS df FROM tf GROUP BY term), n){kept},
     w AS (SELECT a.review_id, a.term, a.tf, a.tf * v.idf AS w FROM atf a JOIN voc v ON a.term = v.term
           WHERE true{keep_filter})
SELECT review_id, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM w
"""


_REVIEW_DOCS = "SELECT review_id, coalesce(reviewText, '') AS t FROM reviews"

TFIDF_VECTORS_SQL = _tfidf_sql(_REVIEW_DOCS)

TFIDF_TOP_TERMS_SQL = (
    "SELECT review_id, term, weight FROM (" + _tfidf_sql(_REVIEW_DOCS, top_k=64) + ")"
)

TFIDF_FIT_ON_TRAIN_SQL = _tfidf_sql(
    "SELECT review_id, coalesce(reviewText, '') AS t FROM reviews WHERE unixReviewTime < 1483228800",
    "SELECT review_id, coalesce(reviewText, '') AS t FROM reviews WHERE unixReviewTime >= 1483228800",
)

TFIDF_VOCABULARY_SQL = """
WITH docs AS (SELECT review_id, coalesce(reviewText, '') AS t FROM reviews),
     n AS (SELECT count(*) AS n FROM docs),
     tf AS (SELECT DISTINCT review_id, term
            FROM (SELECT review_id, unnest(regexp_extract_all(lower(t), '[\\p{L}\\p{N}_]{2,}')) AS term FROM docs))
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df,
       ln((1 + n) / (1 + df)) + 1 AS idf
FROM (SELECT term, count(*) AS df FROM tf GROUP BY term), n
"""
