"""Prepare catalogue rows and reviews for training.

Products: drop rows without an id or without any text, give the first row of
each id the encoder features of its first stored file, drop rows without
features, pool the normalised text and standardise the image vectors over the
remaining rows.

Reviews: item minimum (5 rows), then user minimum (2 rows), one pass each;
drop rows with neither text nor summary; pool the normalised text.

Filters run before text normalisation, so text work is spent only on rows
that survive; the results are the same in either order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import text as tx
from ratewise.operators import filters, image_features as imf
from ratewise.operators.text import PRODUCT_TEXT, REVIEW_TEXT, _normalized_cells_sql, normalize_columns
from ratewise.operators.wordlists import WordLists


@dataclass
class PreparedProducts:
    table: DataFrame  # product_row_id, asin, wordpool, image
    stats: DataFrame  # position, n, mean, std of the raw image vectors


def pooled_products(products: DataFrame, image_features: DataFrame, words: WordLists) -> DataFrame:
    """Rows that keep an image, with their word pool and raw features (before standardising)."""
    rows = filters.drop_all_null(products.where(F.col("asin").isNotNull()), ["title", "brand", "description"])
    firsts = imf.first_rows(rows).join(
        imf.features_by_stem(image_features).withColumnRenamed("stem", "asin"), "asin"
    ).where(F.col("features").isNotNull())
    with_image = rows.join(firsts.select("product_row_id", "features"), "product_row_id")
    return normalize_columns(with_image, PRODUCT_TEXT, words).withColumn(
        "wordpool", tx.pool(*[F.col(c) for c in PRODUCT_TEXT])
    ).select("product_row_id", "asin", "wordpool", "features")


def prepare_products(products: DataFrame, image_features: DataFrame, words: WordLists) -> PreparedProducts:
    pooled = pooled_products(products, image_features, words)
    stats = imf.feature_stats(pooled, "features")
    table = imf.standardize(pooled, stats, "features", "image").select("product_row_id", "asin", "wordpool", "image")
    return PreparedProducts(table, stats)


def prepare_reviews(reviews: DataFrame, words: WordLists, item_min: int = filters.ITEM_MINIMUM,
                    user_min: int = filters.USER_MINIMUM) -> DataFrame:
    supported = filters.filter_min_support(reviews, item_min, user_min)
    texted = filters.drop_all_null(supported, ["reviewText", "summary"])
    return normalize_columns(texted, REVIEW_TEXT, words).select(
        "review_id", "asin", "reviewerID", "overall", tx.pool(*[F.col(c) for c in REVIEW_TEXT]).alias("reviewpool")
    )


# ---- reference SQL ---------------------------------------------------------

_SUPPORTED_SQL = """
  items AS (SELECT * FROM reviews WHERE asin IN (
              SELECT asin FROM reviews WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 5)),
  users AS (SELECT * FROM items WHERE reviewerID IN (
              SELECT reviewerID FROM items WHERE reviewerID IS NOT NULL GROUP BY reviewerID HAVING count(*) >= 2)),
  texted AS (SELECT * FROM users WHERE reviewText IS NOT NULL OR summary IS NOT NULL),"""

PREPARE_REVIEWS_SQL = _normalized_cells_sql(
    "SELECT review_id AS id, 'text' AS col, reviewText AS v FROM texted "
    "UNION ALL SELECT review_id, 'summary', summary FROM texted", _SUPPORTED_SQL) + """
SELECT t.review_id, t.asin, t.reviewerID, t.overall,
       coalesce(max(n.s) FILTER (WHERE n.col = 'text'), '') || ' ' ||
       coalesce(max(n.s) FILTER (WHERE n.col = 'summary'), '') AS reviewpool
FROM texted t JOIN normed n ON n.id = t.review_id
GROUP BY t.review_id, t.asin, t.reviewerID, t.overall"""

_KEPT_PRODUCTS_SQL = """
  prows AS (SELECT * FROM products WHERE asin IS NOT NULL
            AND (title IS NOT NULL OR brand IS NOT NULL OR description IS NOT NULL)),
  first_rows AS (SELECT asin, min(product_row_id) AS product_row_id FROM prows GROUP BY asin),
  feats AS (SELECT left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$'))
                   - length(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1))) AS stem,
                   path, features FROM image_features),
  first_file AS (SELECT stem, arg_min(features, path) AS features FROM feats GROUP BY stem),
  chosen AS (SELECT p.*, b.features FROM prows p JOIN first_rows f ON f.product_row_id = p.product_row_id
           JOIN first_file b ON b.stem = p.asin WHERE b.features IS NOT NULL),"""

PREPARE_PRODUCTS_SQL = _normalized_cells_sql(
    "SELECT product_row_id AS id, 'title' AS col, title AS v FROM chosen "
    "UNION ALL SELECT product_row_id, 'brand', brand FROM chosen "
    "UNION ALL SELECT product_row_id, 'description', "
    "array_to_string(list_filter(description, lambda x: x IS NOT NULL), ' ') FROM chosen", _KEPT_PRODUCTS_SQL) + """,
  pooled AS (
    SELECT k.product_row_id, k.asin, k.features,
           coalesce(max(n.s) FILTER (WHERE n.col = 'title'), '') || ' ' ||
           coalesce(max(n.s) FILTER (WHERE n.col = 'brand'), '') || ' ' ||
           coalesce(max(n.s) FILTER (WHERE n.col = 'description'), '') AS wordpool
    FROM chosen k JOIN normed n ON n.id = k.product_row_id GROUP BY k.product_row_id, k.asin, k.features),
  stats AS (
    SELECT list(mean ORDER BY i) AS means, list(std ORDER BY i) AS stds FROM (
      SELECT i, avg(x) AS mean, stddev_pop(x) AS std
      FROM (SELECT unnest(features)::DOUBLE AS x, unnest(range(1, len(features) + 1)) AS i FROM pooled)
      GROUP BY i))
SELECT product_row_id, asin, wordpool,
       list_transform(features, lambda x, i: CASE WHEN s.stds[i] = 0 THEN 0.0
                                                ELSE (x::DOUBLE - s.means[i]) / s.stds[i] END) AS image
FROM pooled, stats s"""

REVIEW_LENGTH_STATS_SQL = _normalized_cells_sql(
    "SELECT review_id AS id, 'text' AS col, reviewText AS v FROM texted "
    "UNION ALL SELECT review_id, 'summary', summary FROM texted",
    " texted AS (SELECT * FROM reviews WHERE reviewText IS NOT NULL OR summary IS NOT NULL),") + """,
  lengths AS (SELECT t.review_id, t.overall,
                     CAST(sum(len(list_filter(string_split(coalesce(n.s, ''), ' '), lambda w: w <> ''))) AS BIGINT) AS l
              FROM texted t JOIN normed n ON n.id = t.review_id GROUP BY t.review_id, t.overall)
SELECT overall, count(*) AS n_reviews, avg(l) AS mean_words, min(l) AS min_words, quantile_disc(l, 0.5) AS p50_words,
       quantile_disc(l, 0.9) AS p90_words, quantile_disc(l, 0.99) AS p99_words, max(l) AS max_words
FROM lengths GROUP BY overall"""

# Five-star rows cut to the rounded mean size of the other rating classes, seed 7.
REBALANCE_RATINGS_SQL = f"""
WITH p AS ({PREPARE_REVIEWS_SQL}),
     m AS (SELECT round_even(avg(c), 0) AS m FROM (
             SELECT overall, count(*) AS c FROM p WHERE overall IS NOT NULL AND overall <> 5 GROUP BY overall)),
     tops AS (SELECT review_id, overall,
                     row_number() OVER (ORDER BY md5('7:' || CAST(review_id AS VARCHAR)), review_id) AS pos
              FROM p WHERE overall = 5)
SELECT review_id, overall FROM p WHERE overall IS NULL OR overall <> 5
UNION ALL
SELECT review_id, overall FROM tops, m WHERE pos <= coalesce(m.m, 0)
"""
