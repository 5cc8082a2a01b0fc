"""Separate reviews that can train the rating model from those that can't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.skew import join_per_key

RECORD = ["asin", "reviewerID", "overall", "reviewText", "summary", "unixReviewTime"]


def add_reasons(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reasons``: why a review can't be used, in a fixed order; empty for a usable one.

    Repeats are found by a 256-bit digest of the record, so that long texts
    are not shuffled; the one with the lowest id is not a repeat.
    """
    known = products.select("asin").where(F.col("asin").isNotNull()).distinct().withColumn("_known", F.lit(True))
    items = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("_n"))
    with_item = join_per_key(reviews.where(F.col("asin").isNotNull()), items.join(known, "asin", "left"), "asin", "_n", "review_id")
    rows = with_item.unionByName(reviews.where(F.col("asin").isNull()), allowMissingColumns=True)

    # Adding 0.0 turns -0.0, which equals 0.0, into it.
    record = F.struct(*[(F.col(c) + 0.0 if c == "overall" else F.col(c)).alias(c) for c in RECORD])
    rows = rows.withColumn("_record", F.sha2(F.to_json(record), 256))
    firsts = rows.groupBy("_record").agg(F.min("review_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    rating = F.col("overall")
    reasons = [
        ("no_item", F.col("asin").isNull()),
        ("no_user", F.col("reviewerID").isNull()),
        ("no_rating", rating.isNull() | F.isnan(rating) | (rating < 1) | (rating > 5)),
        ("no_text", F.col("reviewText").isNull() & F.col("summary").isNull()),
        ("unknown_item", F.col("asin").isNotNull() & F.col("_known").isNull()),
        ("repeated", F.col("review_id") > F.col("_first")),
    ]
    found = F.array_compact(F.array(*[F.when(is_so, F.lit(name)) for name, is_so in reasons]))
    return join_per_key(rows, firsts, "_record", "_n", "review_id").select(*reviews.columns, found.alias("reasons"))


def screen(reviews: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Write usable reviews to ``folder``/accepted, the others with their reasons to ``folder``/quarantined.

    Returns all reviews with their reasons, read from what was written.
    """
    spark = reviews.sparkSession
    add_reasons(reviews, products).write.parquet(f"{folder}/screened")
    screened = spark.read.parquet(f"{folder}/screened")
    usable = F.size("reasons") == 0
    screened.where(usable).drop("reasons").write.parquet(f"{folder}/accepted")
    screened.where(~usable).write.parquet(f"{folder}/quarantined")
    return screened


def reason_counts(screened: DataFrame) -> DataFrame:
    return screened.select(F.explode("reasons").alias("reason")).groupBy("reason").count()


SCREEN_REVIEWS_SQL = """
WITH firsts AS (
  SELECT *, min(review_id) OVER (PARTITION BY asin, reviewerID, overall, reviewText, summary, unixReviewTime) AS first
  FROM reviews)
SELECT review_id, list_filter([
  CASE WHEN asin IS NULL THEN 'no_item' END,
  CASE WHEN reviewerID IS NULL THEN 'no_user' END,
  CASE WHEN overall IS NULL OR isnan(overall) OR overall < 1 OR overall > 5 THEN 'no_rating' END,
  CASE WHEN reviewText IS NULL AND summary IS NULL THEN 'no_text' END,
  CASE WHEN asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL) THEN 'unknown_item' END,
  CASE WHEN review_id > first THEN 'repeated' END], lambda x: x IS NOT NULL) AS reasons
FROM firsts
"""
