"""Joins of rows with one value per key, for keys that may hold a large share of all rows.

Spark splits a skewed join partition only when both sides come straight from a
shuffle; an aggregate on the join key does not.  Here the keys holding at least
1/10,000 of the rows, of which there are at most 10,000, are broadcast, and
their rows stay where they are; only the rest meet in a shuffled join.  The
aggregate is stored in the shared work folder first, as it is read three times.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import work_dir

MAX_HOT_KEYS = 10_000


def spread_by(rows: DataFrame, key: str, count: int, most: int) -> DataFrame:
    """``rows``, of which there are about ``count``, with those of a key in one task and about ``most`` in each.

    The setting for shuffles is one number for all sizes of data, so the memory
    that a task needs would grow with them.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / most))
    return rows.repartition(tasks, key)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str, row_id: str, most: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``per_key`` holds per ``key``.

    ``count`` is the column of ``per_key`` with the number of rows of a key;
    it is not returned.  ``row_id`` tells the rows of a key apart and spreads
    them over the tasks of the shuffled join, in which they match nothing.
    With ``most``, the rows of a ``row_id`` come back in one task, with about that
    many rows in each.
    """
    values = [c for c in per_key.columns if c not in (key, count)]
    path = work_dir(rows.sparkSession, "per-key")
    per_key.write.parquet(path)
    per_key = rows.sparkSession.read.parquet(path)
    total = per_key.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * F.lit(MAX_HOT_KEYS) >= F.lit(total)
    packed = F.struct(F.lit(True).alias("_found"), *values)
    hot = per_key.where(is_hot).select(key, packed.alias("_hot"))
    cold = per_key.where(~is_hot).select(key, packed.alias("_cold"), F.lit(0).cast("long").alias("_spread"))
    marked = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_spread", F.when(F.col("_hot").isNotNull(), F.xxhash64(row_id).bitwiseOR(F.lit(1))).otherwise(F.lit(0)))
    found = marked.join(cold, [key, "_spread"], "left").withColumn("_both", F.coalesce("_hot", "_cold"))
    joined = found.where(F.col("_both").isNotNull()).select(*rows.columns, *[F.col(f"_both.{v}").alias(v) for v in values])
    return joined if most is None else spread_by(joined, row_id, total, most)
