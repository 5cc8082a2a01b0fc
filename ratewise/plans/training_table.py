"""The training table: prepared reviews joined to prepared products, with TF-IDF text and id codes.

The joined rows are written to the shared work folder first, so the text
pipeline runs once; the vocabulary, the two code tables and the final table
are derived from the stored rows and written beside them.  Later stages
(splits, training epochs) read stored data instead of recomputing lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import text as tx
from ratewise.operators import encoding, tfidf
from ratewise.session import stored_once

COLUMNS = ["review_id", "product_row_id", "asin", "reviewerID", "item_code", "user_code", "overall", "image",
           "terms", "weights"]


@dataclass
class TrainingTable:
    table: DataFrame       # COLUMNS
    vocabulary: DataFrame  # term, term_index, df, idf
    items: DataFrame       # value, code
    users: DataFrame       # value, code


def join_prepared(prepared_reviews: DataFrame, prepared_products: DataFrame) -> DataFrame:
    """Reviews meet the one prepared row of their product; ``text`` pools both word pools."""
    return prepared_reviews.join(prepared_products.select("product_row_id", "asin", "wordpool"), "asin").select(
        "review_id", "product_row_id", "asin", "reviewerID", "overall",
        tx.pool(F.col("reviewpool"), F.col("wordpool")).alias("text"),
    )


def build(prepared_reviews: DataFrame, prepared_products: DataFrame, folder: str) -> TrainingTable:
    """Build the training table, its vocabulary and code tables, and keep them under ``folder``.

    A run that was stopped goes on from the parts that ``folder`` holds.  Image
    vectors are the widest column and join last.
    """
    spark = prepared_reviews.sparkSession

    def kept(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        return stored_once(spark, f"{folder}/{name}", make)

    products = kept("products", lambda: prepared_products)
    joined = kept("joined", lambda: join_prepared(prepared_reviews, products))
    counts = kept("term_counts", lambda: tfidf.term_counts(joined, "review_id", "text"))
    vocabulary = kept("vocabulary", lambda: tfidf.fit(joined, "text", counts=counts).vocabulary)
    items = kept("items", lambda: encoding.encode_values(joined, "asin"))
    users = kept("users", lambda: encoding.encode_values(joined, "reviewerID"))

    def table() -> DataFrame:
        vectors = tfidf.sparse_vectors(joined.drop("text"), tfidf.weigh(counts, vocabulary, "review_id"), "review_id")
        coded = vectors.join(items.select(F.col("value").alias("asin"), F.col("code").alias("item_code")), "asin").join(
            users.select(F.col("value").alias("reviewerID"), F.col("code").alias("user_code")), "reviewerID")
        return coded.join(products.select("product_row_id", "image"), "product_row_id").select(*COLUMNS)

    return TrainingTable(kept("table", table), vocabulary, items, users)


def _training_sql() -> str:
    from ratewise.plans.prepare import PREPARE_PRODUCTS_SQL, PREPARE_REVIEWS_SQL

    return f"""
WITH j AS (SELECT r.review_id, p.product_row_id, r.asin, r.reviewerID, r.overall, p.image,
                  r.reviewpool || ' ' || p.wordpool AS t
           FROM ({PREPARE_REVIEWS_SQL}) r JOIN ({PREPARE_PRODUCTS_SQL}) p ON r.asin = p.asin),
     n AS (SELECT count(*) AS n FROM j),
     tf AS (SELECT review_id, term, count(*) AS tf
            FROM (SELECT review_id, unnest(regexp_extract_all(lower(t), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM j)
            GROUP BY ALL),
     voc AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
                    ln((1 + n) / (1 + df)) + 1 AS idf
             FROM (SELECT term, count(*) AS df FROM tf GROUP BY term), n),
     w AS (SELECT tf.review_id, v.term_index, tf.tf * v.idf AS w FROM tf JOIN voc v USING (term)),
     wn AS (SELECT review_id, term_index, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM w),
     vec AS (SELECT review_id, list(term_index ORDER BY term_index) AS terms,
                    list(weight ORDER BY term_index) AS weights FROM wn GROUP BY review_id),
     items AS (SELECT asin, CAST(row_number() OVER (ORDER BY asin) - 1 AS INTEGER) AS item_code
               FROM (SELECT DISTINCT asin FROM j)),
     users AS (SELECT reviewerID, CAST(row_number() OVER (ORDER BY reviewerID) - 1 AS INTEGER) AS user_code
               FROM (SELECT DISTINCT reviewerID FROM j))
"""


BUILD_TRAINING_TABLE_SQL = _training_sql() + """
SELECT j.review_id, j.product_row_id, j.asin, j.reviewerID, i.item_code, u.user_code, j.overall, j.image,
       coalesce(vec.terms, []::INTEGER[]) AS terms, coalesce(vec.weights, []::DOUBLE[]) AS weights
FROM j LEFT JOIN vec USING (review_id) JOIN items i USING (asin) JOIN users u USING (reviewerID)
"""

DATASET_DIMENSIONS_SQL = _training_sql() + """
SELECT (SELECT count(*) FROM j) AS n_rows, (SELECT count(DISTINCT asin) FROM j) AS n_items,
       (SELECT count(DISTINCT reviewerID) FROM j) AS n_users, (SELECT count(*) FROM voc) AS text_width,
       (SELECT CAST(max(len(image)) AS INTEGER) FROM j) AS image_width
"""


def _split_sql(validation: bool) -> str:
    ranked = (f"SELECT review_id, row_number() OVER (ORDER BY md5('7:' || CAST(review_id AS VARCHAR)), review_id) "
              f"AS pos, count(*) OVER () AS n FROM ({BUILD_TRAINING_TABLE_SQL})")
    if not validation:
        split = "CASE WHEN pos <= ceil(n * 0.2) THEN 'test' ELSE 'train' END"
    else:
        split = ("CASE WHEN pos <= ceil(n * 0.2) THEN 'test' "
                 "WHEN pos - ceil(n * 0.2) <= floor((n - ceil(n * 0.2)) * 0.8) THEN 'fit' ELSE 'validation' END")
    return f"SELECT review_id, {split} AS split FROM ({ranked})"


TRAIN_TEST_SPLIT_SQL = _split_sql(False)

VALIDATION_HOLDOUT_SQL = _split_sql(True)


def _stage_sql(stage: str, source: str) -> str:
    return (f"SELECT '{stage}' AS stage, count(*) AS rows, count(DISTINCT reviewerID) AS users, "
            f"count(DISTINCT asin) AS items, (SELECT count(*) FROM (SELECT asin FROM {source} WHERE asin IS NOT NULL "
            f"GROUP BY asin HAVING count(*) < 5)) AS short_items FROM {source}")


SUPPORT_FILTER_REPORT_SQL = _training_sql() + """,
     s_items AS (SELECT * FROM reviews WHERE asin IN (
                   SELECT asin FROM reviews WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 5)),
     s_users AS (SELECT * FROM s_items WHERE reviewerID IN (
                   SELECT reviewerID FROM s_items WHERE reviewerID IS NOT NULL GROUP BY reviewerID HAVING count(*) >= 2)),
     s_text AS (SELECT * FROM s_users WHERE reviewText IS NOT NULL OR summary IS NOT NULL)
""" + " UNION ALL ".join(_stage_sql(st, src) for st, src in
                         [("input", "reviews"), ("items", "s_items"), ("users", "s_users"), ("text", "s_text"),
                          ("joined", "j")])
