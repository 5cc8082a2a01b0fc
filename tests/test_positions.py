"""Positions stay gapless whatever the partitioning and the reuse of exchanges."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators import ranking


@pytest.mark.parametrize("partitions", [4, 16])
@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_and_samples_are_exact(spark, partitions, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(60_000).select("id", F.repeat(F.lit("x"), 50).alias("wide"), F.rand(3).alias("r"))
        rows = ranking.add_positions(df, ranking.random_order("id", 7), partitions=partitions).collect()
        assert sorted(r.position for r in rows) == list(range(1, 60_001))
        assert len(ranking.sample_exact(df, 0.25, 7, "id").collect()) == 15_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
