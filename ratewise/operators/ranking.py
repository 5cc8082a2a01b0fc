"""Global ordering, exact samples and exact splits without a single-partition window.

``add_positions`` numbers rows 1..n in a total order.  Rows are range
partitioned on the order (the sort keys plus a unique tie-breaker, so even a
key holding a third of all rows spreads over many partitions), sorted within
each partition, numbered locally and stored in the shared work folder.  The
split points of a range partitioning are sampled, so planning it twice can give
two layouts; rows and per-partition counts are therefore both read from the
stored copy.  Only the count table, one row per partition, is broadcast.

Random ranks come from ``md5(seed ':' row_id)``: independent of partitioning
and of the execution, so a sample or split is reproducible from its seed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import work_dir

_LOCAL_BITS = 33


def add_positions(df: DataFrame, order: list[Column], name: str = "position", total: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` (which must be a total order).

    With ``total``, also add the row count of ``df`` under that name.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "positions")
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rk_id", F.monotonically_increasing_id())
        .withColumn("_rk_part", F.shiftrightunsigned(F.col("_rk_id"), _LOCAL_BITS))
        .write.parquet(path)
    )
    ranged = spark.read.parquet(path)
    counts = ranged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    whole = Window.partitionBy(F.lit(0))
    offsets = counts.select(
        "_rk_part",
        (F.sum("_rk_n").over(whole.orderBy("_rk_part")) - F.col("_rk_n")).alias("_rk_offset"),
        F.sum("_rk_n").over(whole).alias("_rk_total"),
    )
    out = ranged.join(F.broadcast(offsets), "_rk_part").withColumn(
        name, F.col("_rk_offset") + F.col("_rk_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + F.lit(1)
    )
    if total:
        out = out.withColumn(total, F.col("_rk_total"))
    return out.drop("_rk_id", "_rk_part", "_rk_offset", "_rk_total")


def share_of(count: Column, share: float) -> Column:
    """count * share in exact decimal arithmetic, so 0.2 * 15 is 3, not 3.0000000000000004."""
    return count.cast("decimal(38,0)") * F.lit(Decimal(repr(float(share))))


def seeded_key(row_id: str, seed: int) -> Column:
    """Pseudo-random sort key of a row, fixed by the seed and the row id."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(row_id).cast("string")))


def random_order(row_id: str, seed: int) -> list[Column]:
    return [seeded_key(row_id, seed).asc(), F.col(row_id).asc()]


def sort_by_time(df: DataFrame, time_col: str = "unixReviewTime", row_id: str = "review_id") -> DataFrame:
    """Position by time ascending, missing times last, ties by row id."""
    return add_positions(df, [F.col(time_col).asc_nulls_last(), F.col(row_id).asc()])


def sample_exact(df: DataFrame, fraction: float, seed: int, row_id: str) -> DataFrame:
    """Exactly round-half-even(fraction * n) rows, without replacement, fixed by the seed."""
    ranked = add_positions(df, random_order(row_id, seed), name="_rk_pos", total="_rk_n")
    keep = F.col("_rk_pos") <= F.bround(share_of(F.col("_rk_n"), fraction), 0)
    return ranked.where(keep).drop("_rk_pos", "_rk_n")


def split_column(df: DataFrame, seed: int, row_id: str, test_share: float = 0.2,
                 validation_share: float | None = None) -> DataFrame:
    """Add ``split``: ceil(test_share * N) rows are 'test'.

    Without a validation share the rest are 'train'.  With one, of the n
    remaining rows the first floor((1 - validation_share) * n) are 'fit' and
    the others 'validation'; the sets are fixed by the seed.
    """
    ranked = add_positions(df, random_order(row_id, seed), name="_rk_pos", total="_rk_n")
    n_test = F.ceil(share_of(F.col("_rk_n"), test_share))
    pos = F.col("_rk_pos")
    if validation_share is None:
        split = F.when(pos <= n_test, "test").otherwise("train")
    else:
        n_fit = F.floor(share_of(F.col("_rk_n") - n_test, 1.0 - float(validation_share)))
        split = F.when(pos <= n_test, "test").when(pos - n_test <= n_fit, "fit").otherwise("validation")
    return ranked.withColumn("split", split).drop("_rk_pos", "_rk_n")


def rebalance_ratings(df: DataFrame, seed: int, rating: str = "overall", row_id: str = "review_id",
                      top: float = 5.0) -> DataFrame:
    """Downsample ``top``-rated rows to the rounded mean size of the other rating classes."""
    others = (
        df.where(F.col(rating).isNotNull() & (F.col(rating) != top))
        .groupBy(rating).count()
        .agg(F.bround(F.avg("count"), 0).cast("long").alias("m"))
    )
    m = others.scalar()
    kept_other = df.where(F.col(rating).isNull() | (F.col(rating) != top))
    tops = add_positions(df.where(F.col(rating) == top), random_order(row_id, seed), name="_rk_pos")
    kept_top = tops.where(F.col("_rk_pos") <= F.coalesce(m, F.lit(0))).drop("_rk_pos")
    return kept_other.unionByName(kept_top)


SORT_BY_REVIEW_TIME_SQL = """
SELECT review_id, unixReviewTime,
       row_number() OVER (ORDER BY unixReviewTime ASC NULLS LAST, review_id) AS position
FROM reviews
"""

# Exact half-sample of the catalogue under seed 7, ranked by the same md5 key.
SAMPLE_PRODUCTS_SQL = """
WITH ranked AS (
  SELECT product_row_id, asin,
         row_number() OVER (ORDER BY md5('7:' || CAST(product_row_id AS VARCHAR)), product_row_id) AS pos,
         count(*) OVER () AS n
  FROM products)
SELECT product_row_id, asin FROM ranked WHERE pos <= round_even(n * 0.5, 0)
"""
