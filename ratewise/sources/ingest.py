"""Ingest raw review and catalogue records into typed tables.

Raw deliveries are JSON lines (often gzipped) or Parquet.  Both are read with
a declared schema and in FAILFAST mode, so a malformed record stops the run
rather than turning into a row of nulls.  Gzip files are not splittable, so
the records are repartitioned before any further work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import work_dir
from ratewise.sources.tables import PRODUCTS, REVIEWS, spread

REVIEW_COLUMNS = ["review_id", "asin", "reviewerID", "overall", "reviewText", "summary", "unixReviewTime"]
PRODUCT_COLUMNS = ["product_row_id", "asin", "title", "brand", "description", "imageURLHighRes", "imageURL"]


def read_records(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read raw records with a declared schema; malformed records raise.

    A gzipped JSON file is read by one task, so records arriving in fewer
    splits than the session has cores are spread before further work.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        df = reader.option("mode", "FAILFAST").json(path)
    elif fmt == "parquet":
        missing = set(schema.names) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
        df = reader.parquet(path)
    else:
        raise ValueError(f"unsupported record format: {fmt}")
    return spread(df)


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Keep every record and the columns later jobs use; add the review time as a timestamp."""
    return raw.select(*REVIEW_COLUMNS).withColumn("review_ts", F.timestamp_seconds("unixReviewTime"))


def typed_products(raw: DataFrame) -> DataFrame:
    """Keep every record with list-valued text and URL lists intact."""
    return raw.select(*PRODUCT_COLUMNS)


def ingest_reviews(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Load raw reviews, write the typed reviews table to ``target`` and return it."""
    typed_reviews(read_records(spark, source, REVIEWS, fmt)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ingest_products(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Load raw catalogue records, write the typed products table to ``target`` and return it."""
    typed_products(read_records(spark, source, PRODUCTS, fmt)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def number_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load review lines (JSON, gzipped or not) that carry no row id; ``review_id`` is the line's 0-based place.

    Places count through the files in the order of their names.  Spark reads
    the lines of a file split in order, so a line's place in its split and the
    sizes of the splits before it are enough; the latter table has one row per
    split.  A malformed or blank line raises.
    """
    text = "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in REVIEWS if f.name != "review_id") + ">"
    record = F.from_json("value", text, {"mode": "FAILFAST"})  # null for a blank line
    lines = spark.read.text(source).select(
        F.coalesce(record, F.raise_error(F.lit("a review line is blank"))).alias("record"), F.monotonically_increasing_id().alias("row"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    read = work_dir(spark, "review-lines")
    lines.write.parquet(read)
    lines = spark.read.parquet(read)
    splits = lines.groupBy("file", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "split")) - F.col("n")
    numbered = lines.join(F.broadcast(splits.withColumn("before", before)), ["file", "split"])
    place = F.col("row") - F.col("first") + F.col("before")
    numbered.select(place.alias("review_id"), "record.*").write.parquet(target)
    return spark.read.parquet(target)


INGEST_REVIEWS_SQL = """
SELECT review_id, asin, reviewerID, overall, reviewText, summary, unixReviewTime,
       to_timestamp(unixReviewTime) AS review_ts
FROM reviews
"""

INGEST_PRODUCTS_SQL = """
SELECT product_row_id, asin, title, brand, description, imageURLHighRes, imageURL FROM products
"""
