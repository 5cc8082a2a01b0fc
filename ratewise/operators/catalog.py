"""Catalogue and image-store operators: duplicates, first rows, manifests and coverage.

Per-key choices ("the lowest row id", "the lowest path") are aggregates with
``min_by``, which partially aggregate before the shuffle and so stay cheap
when one key repeats many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.paths import image_columns, last_segment, suffix_of

PRODUCT_VALUE_COLUMNS = ["asin", "title", "brand", "description", "imageURLHighRes", "imageURL", "price", "main_cat"]
REVIEW_RECORD_COLUMNS = ["asin", "reviewerID", "overall", "reviewText", "summary", "unixReviewTime"]


def scan_image_files(files: DataFrame) -> DataFrame:
    """One row per stored file with its name, stem (the product id), suffix and size."""
    return files.select("path", *[c.alias(n) for n, c in image_columns(F.col("path")).items()], "length").select(
        "path", "file_name", "stem", "suffix", "length"
    )


def dedupe_products(products: DataFrame, columns=("product_row_id", "title", "brand", "description")) -> DataFrame:
    """One row per non-null asin: the lowest product_row_id, values unchanged."""
    picked = products.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.min_by(F.struct(*columns), "product_row_id").alias("_row")
    )
    return picked.select("asin", *[F.col(f"_row.{c}").alias(c) for c in columns])


def duplicate_products(products: DataFrame) -> DataFrame:
    """asins with two or more rows; ``identical`` when all rows agree outside product_row_id."""
    values = F.struct(*[F.col(c) for c in PRODUCT_VALUE_COLUMNS if c in products.columns])
    return (
        products.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("product_row_id").alias("kept_row_id"),
            F.count_distinct(values).alias("_variants"),
        )
        .where(F.col("n_rows") >= 2)
        .select("asin", "n_rows", "kept_row_id", (F.col("_variants") == 1).alias("identical"))
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of two or more records equal in every record column (null equals null).

    Texts are compared by their SHA-256 digests, so that long ones are not shuffled.
    """
    texts = {"reviewText", "summary"}
    keys = [F.sha2(c, 256).alias(f"_{c}") if c in texts else F.col(c) for c in REVIEW_RECORD_COLUMNS]
    grouped = reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("review_id").alias("first_review_id"),
        F.sort_array(F.collect_list("review_id")).alias("review_ids"),
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        "first_review_id", "asin", "reviewerID", "unixReviewTime", "n_rows", "review_ids"
    )


def first_file_per_stem(files: DataFrame) -> DataFrame:
    """One stored file per stem: the lowest path, how many files share the stem, the chosen size."""
    named = files.withColumn("stem", image_columns(F.col("path"))["stem"])
    return named.groupBy("stem").agg(
        F.min("path").alias("path"), F.count(F.lit(1)).alias("n_files"), F.min_by("length", "path").alias("length")
    )


def intersect_image_keys(products: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct non-null asins that name at least one stored file, with the file count."""
    stems = files.select(image_columns(F.col("path"))["stem"].alias("asin")).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_files"))
    asins = products.select("asin").where(F.col("asin").isNotNull())
    return stems.join(asins, "asin", "left_semi")


def image_manifest(products: DataFrame, url_cols=("imageURLHighRes", "imageURL")) -> DataFrame:
    """(product_row_id, asin, url, file_name) per product row with a usable URL list.

    The first URL list that is not null is used, so an empty high-resolution
    list does not fall back; empty lists give no row.
    """
    urls = F.coalesce(*[F.col(c) for c in url_cols])
    rows = products.select("product_row_id", "asin", urls.alias("_urls")).where(
        F.col("asin").isNotNull() & F.col("_urls").isNotNull() & (F.size("_urls") > 0)
    )
    url = F.get(F.col("_urls"), 0)
    return rows.select(
        "product_row_id", "asin", url.alias("url"),
        F.concat(F.col("asin"), suffix_of(last_segment(url))).alias("file_name"),
    )


def download_targets(manifest: DataFrame) -> DataFrame:
    """Distinct file names, each with the asin and url of its lowest product row."""
    return manifest.groupBy("file_name").agg(F.min_by(F.struct("asin", "url"), "product_row_id").alias("_t")).select(
        "file_name", "_t.asin", "_t.url"
    )


def stored_names(files: DataFrame) -> DataFrame:
    return files.select(last_segment(F.col("path")).alias("file_name")).distinct()


def pending_downloads(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Targets with no stored file of exactly that name."""
    return download_targets(manifest).join(stored_names(files), "file_name", "left_anti")


def image_coverage(products: DataFrame, files: DataFrame) -> DataFrame:
    """One row: fetchable rows, distinct targets, stored and pending targets, orphan files."""
    manifest = image_manifest(products)
    targets = manifest.select("file_name").distinct()
    stored = targets.join(stored_names(files), "file_name", "left_semi")
    asins = products.select(F.col("asin").alias("stem")).where(F.col("stem").isNotNull())
    orphans = files.select(image_columns(F.col("path"))["stem"].alias("stem")).join(asins, "stem", "left_anti")
    n_targets = targets.select(F.count(F.lit(1))).scalar()
    n_stored = stored.select(F.count(F.lit(1))).scalar()
    return manifest.agg(F.count(F.lit(1)).alias("fetchable_rows")).select(
        F.col("fetchable_rows").cast("long"),
        n_targets.cast("long").alias("targets"),
        n_stored.cast("long").alias("stored"),
        (n_targets - n_stored).cast("long").alias("pending"),
        orphans.select(F.count(F.lit(1))).scalar().cast("long").alias("orphan_files"),
    )


_STEM_SQL = "left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - " \
            "length(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1)))"

SCAN_IMAGE_FILES_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, {_STEM_SQL} AS stem,
       regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1) AS suffix, length
FROM image_files
"""

DEDUPE_PRODUCTS_SQL = """
SELECT asin, product_row_id, title, brand, description FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY product_row_id) AS rn
  FROM products WHERE asin IS NOT NULL) WHERE rn = 1
"""

DUPLICATE_PRODUCTS_SQL = """
SELECT asin, count(*) AS n_rows, min(product_row_id) AS kept_row_id,
       count(DISTINCT (title, brand, description, imageURLHighRes, imageURL, price, main_cat)) = 1 AS identical
FROM products WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 2
"""

DUPLICATE_REVIEWS_SQL = """
SELECT min(review_id) AS first_review_id, asin, reviewerID, unixReviewTime, count(*) AS n_rows,
       list(review_id ORDER BY review_id) AS review_ids
FROM reviews GROUP BY asin, reviewerID, overall, reviewText, summary, unixReviewTime
HAVING count(*) >= 2
"""

FIRST_FILE_PER_ASIN_SQL = f"""
SELECT stem, min(path) AS path, count(*) AS n_files, arg_min(length, path) AS length
FROM (SELECT {_STEM_SQL} AS stem, path, length FROM image_files) GROUP BY stem
"""

INTERSECT_IMAGE_KEYS_SQL = f"""
SELECT stem AS asin, count(*) AS n_files
FROM (SELECT {_STEM_SQL} AS stem FROM image_files)
WHERE stem IN (SELECT asin FROM products WHERE asin IS NOT NULL) GROUP BY stem
"""

_MANIFEST_SQL = """
SELECT product_row_id, asin, urls[1] AS url,
       asin || regexp_extract(regexp_extract(urls[1], '[^/]*$'), '^.+(\\.[^.]*)$', 1) AS file_name
FROM (SELECT product_row_id, asin, coalesce(imageURLHighRes, imageURL) AS urls FROM products)
WHERE asin IS NOT NULL AND urls IS NOT NULL AND len(urls) > 0
"""

IMAGE_MANIFEST_SQL = _MANIFEST_SQL

PENDING_DOWNLOADS_SQL = f"""
WITH m AS ({_MANIFEST_SQL})
SELECT file_name, arg_min(asin, product_row_id) AS asin, arg_min(url, product_row_id) AS url
FROM m WHERE file_name NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM image_files)
GROUP BY file_name
"""

IMAGE_COVERAGE_REPORT_SQL = f"""
WITH m AS ({_MANIFEST_SQL}),
     t AS (SELECT DISTINCT file_name FROM m),
     s AS (SELECT file_name FROM t WHERE file_name IN (SELECT regexp_extract(path, '[^/]*$') FROM image_files))
SELECT (SELECT count(*) FROM m) AS fetchable_rows, (SELECT count(*) FROM t) AS targets,
       (SELECT count(*) FROM s) AS stored, (SELECT count(*) FROM t) - (SELECT count(*) FROM s) AS pending,
       (SELECT count(*) FROM image_files
        WHERE {_STEM_SQL} NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)) AS orphan_files
"""

JOIN_REVIEWS_PRODUCTS_SQL = """
SELECT r.review_id, p.product_row_id, r.asin, r.reviewerID, r.overall, p.title
FROM reviews r JOIN products p ON r.asin = p.asin
"""
