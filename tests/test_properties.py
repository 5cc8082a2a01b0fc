"""Properties and hand-worked cases of the jobs that have no single SQL statement."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewise.operators import filters, ranking
from ratewise.plans import jobs

from .conftest import data_dir


def test_positions_are_a_gapless_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("rid"))
    out = ranking.add_positions(df, [F.col("k").asc(), F.col("rid").asc()], partitions=5).collect()
    ordered = sorted(out, key=lambda r: (r["k"], r["rid"]))
    assert [r["position"] for r in ordered] == list(range(1, 5001))


@pytest.mark.parametrize("n,expected", [(5, 2), (7, 4), (6, 3), (1, 0)])
def test_sample_size_rounds_half_to_even(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "rid")
    assert ranking.sample_exact(df, 0.5, 3, "rid").count() == expected


def test_sample_and_split_ignore_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "rid")
    a = {r["rid"] for r in ranking.sample_exact(df.repartition(3), 0.5, 11, "rid").collect()}
    b = {r["rid"] for r in ranking.sample_exact(df.repartition(7), 0.5, 11, "rid").collect()}
    assert a == b and len(a) == 1500
    s1 = {r["rid"]: r["split"] for r in ranking.split_column(df.repartition(2), 5, "rid", 0.2, 0.2).collect()}
    s2 = {r["rid"]: r["split"] for r in ranking.split_column(df.repartition(9), 5, "rid", 0.2, 0.2).collect()}
    assert s1 == s2
    assert Counter(s1.values()) == {"test": 600, "fit": 1920, "validation": 480}


@pytest.mark.parametrize("n,test,fit,val", [(7232, 1447, 4628, 1157), (15, 3, 9, 3)])
def test_split_sizes(spark, n, test, fit, val):
    df = spark.range(n).withColumnRenamed("id", "rid")
    counts = Counter(r["split"] for r in ranking.split_column(df, 1, "rid", 0.2, 0.2).collect())
    assert counts == {"test": test, "fit": fit, "validation": val}


def test_support_filters_hand_case(spark):
    rows = [(1, "A", "u1"), (2, "A", "u1"), (3, "A", "u2"), (4, "A", "u3"), (5, "A", "u4"), (6, "A", None),
            (7, "B", "u2"), (8, "B", "u2"), (9, "B", "u3"), (10, "B", "u3")]
    df = spark.createDataFrame(rows, "review_id long, asin string, reviewerID string")
    kept = filters.filter_min_support(df).collect()
    assert sorted(r["review_id"] for r in kept) == [1, 2]


def _brute_force_core(rows, item_min=5, user_min=2):
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    while True:
        items = Counter(r[1] for r in rows)
        users = Counter(r[2] for r in rows)
        nxt = [r for r in rows if items[r[1]] >= item_min and users[r[2]] >= user_min]
        if len(nxt) == len(rows):
            return {r[0] for r in rows}
        rows = nxt


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_iterated_filter_is_the_fixpoint(spark, folder):
    path = data_dir(folder)
    t = pq.read_table(f"{path}/reviews.parquet", columns=["review_id", "asin", "reviewerID"]).to_pylist()
    expected = _brute_force_core([(r["review_id"], r["asin"], r["reviewerID"]) for r in t])
    got = {r["review_id"] for r in jobs.iterated_support_filter(spark, path).collect()}
    assert got == expected
    once = {r["review_id"] for r in jobs.filter_min_support(spark, path).collect()}
    assert got <= once


def test_rebalance_hand_case(spark):
    rows = [(i, 1.0) for i in range(2)] + [(10 + i, 2.0) for i in range(3)] + [(20 + i, 5.0) for i in range(10)]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "review_id long, overall double")
    out = ranking.rebalance_ratings(df, 3).collect()
    counts = Counter(r["overall"] for r in out)
    assert counts == {1.0: 2, 2.0: 3, 5.0: 2, None: 1}


def test_approx_reports_are_close(spark):
    path = data_dir("sf0.01")
    t = pq.read_table(f"{path}/reviews.parquet", columns=["asin", "reviewerID"]).to_pylist()
    items = len({r["asin"] for r in t if r["asin"] is not None})
    users = len({r["reviewerID"] for r in t if r["reviewerID"] is not None})
    row = jobs.approx_dataset_dimensions(spark, path).first()
    assert row["n_rows"] == len(t)
    assert abs(row["n_items"] - items) <= 0.05 * items and abs(row["n_users"] - users) <= 0.05 * users
    counts = Counter(r["asin"] for r in t if r["asin"] is not None)
    n = sum(counts.values())
    got = {r["asin"]: r["n_rows"] for r in jobs.approx_popular_items(spark, path).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.009 * n for a in got)
    assert all(abs(got[a] - counts[a]) <= 0.01 * counts[a] for a in got)


def test_support_report_stages(spark):
    path = data_dir("sf0.01")
    stages = {r["stage"]: r for r in jobs.support_filter_report(spark, path).collect()}
    assert list(stages) and set(stages) == {"input", "items", "users", "text", "joined"}
    assert stages["input"]["rows"] >= stages["items"]["rows"] >= stages["users"]["rows"] >= stages["text"]["rows"]
    assert stages["text"]["rows"] >= stages["joined"]["rows"]
    assert stages["joined"]["rows"] == jobs.build_training_table(spark, path).count()
    assert stages["items"]["rows"] == jobs.filter_min_item_reviews(spark, path).count()
    assert not math.isnan(stages["input"]["short_items"])
