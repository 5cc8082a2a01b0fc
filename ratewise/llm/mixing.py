"""Mix the sources of a corpus to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the mixture over
its share of the corpus.  A document's copy count is drawn from the Poisson
distribution with that mean by inverting it at a number hashed from the seed
and the document's id, so a rerun or a lost executor draws the same count.
Copies are then dealt to partitions and sorted by a hash, a global shuffle
that needs no sampling pass.

Defined cases: a null source is a source of its own; null and empty texts have
weight 0 in the size of a source but are drawn like all others; rows equal in
id draw equal counts; a source without any text keeps its documents once on
average; an empty table gives an empty mixture; a column named ``copy`` is
replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.corpus import read_table, stored

SEED = 20240229
TEMPERATURE = 0.7


def poisson_quantile(uniform: np.ndarray, mean: float) -> np.ndarray:
    """Smallest k with P(X <= k) > uniform, for X Poisson with this mean."""
    if mean <= 0:
        return np.zeros(len(uniform), dtype=np.int32)
    last = int(mean + 12 * math.sqrt(mean) + 40)
    k = np.arange(last + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    cumulative = np.cumsum(np.exp(k * math.log(mean) - mean - log_factorial))
    return np.searchsorted(cumulative, uniform, side="right").clip(max=last).astype(np.int32)


@F.pandas_udf(T.IntegerType())
def draw_copies(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for hashes, rates in batches:
        uniform = (hashes.to_numpy().view(np.uint64) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        copies = np.zeros(len(uniform), dtype=np.int32)
        rate = rates.to_numpy()
        for mean in np.unique(rate):
            at = rate == mean
            copies[at] = poisson_quantile(uniform[at], float(mean))
        yield pd.Series(copies)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE,
                     epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: its bytes and the mean number of copies per document.

    ``weights`` gives target shares by source; sources it doesn't name are left
    out of the mixture.  Without it the target share of a source is its share
    of the corpus raised to ``temperature``, which lifts small sources.  The
    mixture has ``epochs`` times the bytes of the corpus on average.
    """
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(
        F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).cast("double").alias("_bytes"))
    if weights is None:
        weighed = sizes.withColumn("_weight", F.pow("_bytes", F.lit(temperature)))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        weighed = sizes.withColumn("_weight", F.coalesce(F.create_map(*pairs)[F.col("_source")], F.lit(0.0)))
    whole = weighed.agg(F.sum("_bytes").alias("_all_bytes"), F.sum("_weight").alias("_all_weight"))
    share = F.col("_weight") / F.nullif(F.col("_all_weight"), F.lit(0.0))
    rate = F.lit(epochs) * share * F.col("_all_bytes") / F.nullif(F.col("_bytes"), F.lit(0.0))
    # ``whole`` is one row.
    return weighed.join(F.broadcast(whole)).select(
        "_source", "_bytes", F.coalesce(rate, F.lit(float(epochs))).alias("_rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE,
        epochs: float = 1.0, seed: int = SEED, key: str = "doc_id", source: str = "source",
        text: str = "text") -> DataFrame:
    """The mixture: every document as often as drawn, with ``copy`` from 1, in random order."""
    # Stored, so that Spark sees the size of the table: a short list of sources is broadcast, a long one is not.
    rates = stored(repetition_rates(docs, weights, temperature, epochs, source, text), "rates").select("_source", "_rate")
    drawn = (
        docs.join(rates, docs[source].eqNullSafe(rates["_source"]))
        .withColumn("_copies", draw_copies(F.xxhash64(F.lit(seed), F.col(key)), F.col("_rate")))
        .where("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy")))
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        drawn.repartition(partitions, "_order").sortWithinPartitions("_order")
        .drop("_source", "_rate", "_copies", "_order")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus mixed by the tempered size of its sources, texts included."""
    return mix(read_table(spark, folder))
