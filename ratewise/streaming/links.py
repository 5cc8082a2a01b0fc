"""Reviews linked to catalogue products while both arrive, in any order.

A product may come long after its reviews, and a catalogue row with a lower row id
takes over all reviews of its product, so no watermark could ever drop a review.
What has arrived is therefore kept in tables rather than in a state store:

* ``reviews`` and ``products`` hold the rows of every micro-batch;
* ``links`` holds the links that a micro-batch made or changed.

One query reads both streams, so one checkpoint covers them.  A batch writes only its
own folders, from the rows up to that batch; one that runs again after a restart
replaces them and so neither loses nor repeats a review.  Earlier reviews are read
again only when a batch brings a better row for a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.streaming.tables import batch_writer, latest, read_stream

REVIEW = "review_id bigint, asin string, reviewerID string, overall double"
PRODUCT = "asin string, product_row_id bigint, title string"
LINK = f"{REVIEW}, product_row_id bigint, title string"


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _arrivals(spark: SparkSession, path: str, name: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    rows = read_stream(spark, path, name, files_per_trigger)
    return rows.select(F.struct(*_columns(schema)).alias(name))


def _linker(table: str):
    def link(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def kept(name: str, schema: str) -> DataFrame:
            return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{table}/{name}").where(F.col("batch_id") <= batch_id)

        def keep(rows: DataFrame, name: str) -> None:
            batch_writer(f"{table}/{name}")(rows, batch_id)

        keep(batch.where(F.col("reviews").isNotNull()).select("reviews.*"), "reviews")
        keep(batch.where(F.col("products.asin").isNotNull()).select("products.*"), "products")
        reviews, products = kept("reviews", REVIEW), kept("products", PRODUCT)
        is_new = F.col("batch_id") == batch_id

        # The first catalogue row of every product that this batch names, stored so that
        # Spark can split the reviews of a popular product when it joins them.
        named = reviews.where(is_new).select("asin").union(products.where(is_new).select("asin")).distinct()
        first = products.join(named, "asin", "left_semi").groupBy("asin").agg(
            F.min(F.struct("product_row_id", "title", F.col("batch_id").alias("since"))).alias("_p"))
        keep(first.select("asin", "_p.*"), "firsts")
        firsts = kept("firsts", f"{PRODUCT}, since bigint").where(is_new).drop("batch_id")

        better = firsts.where(F.col("since") == batch_id).select("asin")
        changed = reviews.where(is_new)
        if not better.isEmpty():
            changed = changed.unionByName(reviews.where(~is_new).join(better, "asin", "left_semi"))
        keep(changed.join(firsts, "asin", "left").select(*_columns(LINK)), "links")

    return link


def link_reviews(spark: SparkSession, reviews_path: str, products_path: str, table: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read what has arrived on both streams and return every review with its product's first catalogue row.

    ``product_row_id`` and ``title`` are null for reviews whose product hasn't come yet.
    """
    reviews = _arrivals(spark, reviews_path, "reviews", REVIEW, files_per_trigger)
    products = _arrivals(spark, products_path, "products", PRODUCT, files_per_trigger)
    query = (reviews.unionByName(products, allowMissingColumns=True).writeStream.foreachBatch(_linker(table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest(spark, f"{table}/links", "review_id", LINK)


STREAM_LINK_REVIEWS_SQL = """
SELECT review_id, asin, reviewerID, overall, p.product_row_id, p.title
FROM reviews LEFT JOIN (SELECT asin, min(product_row_id) AS product_row_id, arg_min({'t': title}, product_row_id).t AS title
                        FROM products WHERE asin IS NOT NULL GROUP BY asin) p USING (asin)
"""
