"""Connected components of a link table by repeated star contraction.

Every round points nodes at the smallest node they know of (the large-star and
small-star steps of Kiveris et al., 2014).  Links stay distributed throughout;
each round is stored, which cuts its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import stored


def _smallest(pairs: DataFrame) -> DataFrame:
    """Smallest of each node ``u`` and its neighbours ``v``."""
    # Stored, so that a join with it can split the rows of a node with very many neighbours.
    return stored(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "smallest")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = _smallest(down)
    moved = down.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).where("u <> v")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every linked node but the roots."""
    a, b = links.columns[:2]
    now = stored(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        now = stored(_small_star(_large_star(now)).distinct(), "links")
