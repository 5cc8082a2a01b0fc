"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema, so a drifting delivery fails
loudly instead of silently changing types, and Parquet scans prune to the
columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STYLE = T.StructType([T.StructField("Size", T.StringType()), T.StructField("Color", T.StringType())])

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.StringType()),
        T.StructField("style", STYLE),
        T.StructField("image", T.ArrayType(T.StringType())),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_row_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("imageURLHighRes", T.ArrayType(T.StringType())),
        T.StructField("imageURL", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField("main_cat", T.StringType()),
    ]
)

IMAGE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

IMAGE_FEATURES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])
NOUN_LEXICON = T.StructType([T.StructField("lemma", T.StringType())])
NOUN_EXCEPTIONS = T.StructType([T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())])

SCHEMAS = {
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "image_files": IMAGE_FILES,
    "image_features": IMAGE_FEATURES,
    "stop_words": STOP_WORDS,
    "noun_lexicon": NOUN_LEXICON,
    "noun_exceptions": NOUN_EXCEPTIONS,
}


# Tables that grow with the data; the word lists are fixed dictionaries.
DATA_TABLES = {"reviews", "products", "image_files", "image_features"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table that arrives in fewer splits than the session has cores.

    A delivery written as one large file with one row group is read by a
    single task; per-row work (text normalisation, decoding) would then run
    on one core.  Large deliveries already have many splits and are left as
    they are.  Projections and filters are pushed below the repartition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if name in DATA_TABLES else df


class Tables:
    """Lazy accessors for the tables of one delivery folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
