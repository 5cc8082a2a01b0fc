"""Place documents in shards by jump consistent hashing.

A key's shard follows from the key and the shard count alone: no ring table is
kept, and when shards are appended the only keys that move are those that go
to the new shards (Lamping and Veach, 2014).

Inside a shard every row gets a slot, 0, 1, 2 ... without gaps.  Slots are
counted in buckets, so a shard that holds a large share of the corpus is still
numbered by many tasks.

Defined cases: a null or empty text counts 0 bytes; a null key hashes like any
other value; repeated rows each take a slot of their own; an empty table gives
an empty result; columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.corpus import read_table

STEP = np.uint64(2862933555777941757)  # multiplier of the published generator
ROW_OVERHEAD = 8  # bytes a row takes beside its text


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, in 0 .. shards - 1."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((shard[moving] + 1) * (2147483648.0 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type."""

    @F.pandas_udf(T.IntegerType())
    def place(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for h in hashes:
            yield pd.Series(jump_hash(h.to_numpy().view(np.uint64), shards))

    return place(F.xxhash64(key))


def number_slots(df: DataFrame, shard: str, order: list[str], name: str = "slot", buckets: int = 256) -> DataFrame:
    """Add ``name``: the 0-based place of each row in its shard.

    Rows of a shard are dealt into ``buckets`` by a hash of the ``order``
    columns and numbered bucket by bucket; the table of bucket sizes has at
    most shards x buckets rows.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(shard).orderBy("_bucket")
    starts = sizes.select(shard, "_bucket", (F.sum("_size").over(before) - F.col("_size")).alias("_start"))
    within = Window.partitionBy(shard, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, [shard, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_bucket", "_place", "_start")
    )


def place_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size, checksum, shard and slot of every document, and its shard after one more is appended."""
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        key,
        (F.octet_length(body) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    return number_slots(placed, "shard", [key, "text_crc32", "size"])


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write whole documents as one folder per shard (``shard=0``, ``shard=1`` ...)."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed in 24 shards by their id."""
    placed = place_documents(read_table(spark, folder), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
