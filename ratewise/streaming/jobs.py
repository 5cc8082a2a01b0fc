"""Incremental versions of three batch jobs, as Structured Streaming queries.

* item support: per-item review counts and the item-minimum flag, kept in
  the state store, so late rows simply add to their item's count;
* download targets: each file name's asin and url from its lowest catalogue
  row, replaced when a lower row arrives;
* normalised review text: a stateless projection appended to a file sink,
  whose commit log writes every review once across restarts.

Each job takes the input path and the folders for its checkpoint and its
output, and runs until the available input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import catalog
from ratewise.operators.filters import ITEM_MINIMUM
from ratewise.operators.text import REVIEW_TEXT, normalize_columns
from ratewise.operators.wordlists import WordLists
from ratewise.streaming.tables import latest, read_stream, run_keyed

SUPPORT_SCHEMA = "asin string, n_rows bigint"
TARGET_SCHEMA = "file_name string, asin string, url string"


def item_support(spark: SparkSession, reviews_path: str, table: str, checkpoint: str,
                 item_min: int = ITEM_MINIMUM) -> DataFrame:
    stream = read_stream(spark, reviews_path, "reviews").where(F.col("asin").isNotNull())
    counts = stream.groupBy("asin").agg(F.count(F.lit(1)).alias("n_rows"))
    run_keyed(counts, table, checkpoint)
    current = latest(spark, table, "asin", SUPPORT_SCHEMA)
    return current.select("asin", "n_rows", (F.col("n_rows") >= item_min).alias("eligible"))


def download_targets(spark: SparkSession, products_path: str, table: str, checkpoint: str) -> DataFrame:
    stream = read_stream(spark, products_path, "products")
    manifest = catalog.image_manifest(stream)
    firsts = manifest.groupBy("file_name").agg(F.min(F.struct("product_row_id", "asin", "url")).alias("_t"))
    run_keyed(firsts.select("file_name", F.col("_t.asin").alias("asin"), F.col("_t.url").alias("url")),
              table, checkpoint)
    return latest(spark, table, "file_name", TARGET_SCHEMA)


def normalized_reviews(spark: SparkSession, reviews_path: str, words: WordLists, table: str,
                       checkpoint: str) -> DataFrame:
    stream = read_stream(spark, reviews_path, "reviews")
    normed = normalize_columns(stream, REVIEW_TEXT, words).select("review_id", *REVIEW_TEXT)
    query = (normed.writeStream.format("parquet").outputMode("append").option("path", table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("review_id bigint, text_norm string, summary_norm string").parquet(table)
