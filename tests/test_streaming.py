"""Streaming jobs equal their batch counterparts, also across a restart with new files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratewise.operators import catalog
from ratewise.operators.text import normalize_review_text
from ratewise.operators.wordlists import WordLists
from ratewise.sources.tables import Tables
from ratewise.streaming import jobs as streams, links

from .conftest import assert_same_rows, data_dir, duck


def _split_into(spark, df, folder, key):
    """Write the rows as two arrival files: the first two thirds by key, then the rest."""
    cut = df.approxQuantile(key, [0.66], 0.0)[0]
    df.where(F.col(key) <= cut).coalesce(1).write.parquet(os.path.join(folder, "part1"))
    df.where(F.col(key) > cut).coalesce(1).write.parquet(os.path.join(folder, "part2"))


def _arrive(src, dst, part):
    for name in os.listdir(os.path.join(src, part)):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, part, name), os.path.join(dst, f"{part}-{name}"))


def test_download_targets_match_batch(spark):
    folder = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="ratewise-stream-")
    got = streams.download_targets(spark, f"{folder}/products.parquet", f"{scratch}/t", f"{scratch}/c")
    t = Tables(spark, folder)
    assert_same_rows(got.collect(), catalog.download_targets(catalog.image_manifest(t.products)).collect())


def test_normalized_reviews_once_each(spark):
    folder = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="ratewise-stream-")
    t = Tables(spark, folder)
    words = WordLists.from_folder(t)
    table, ckpt = f"{scratch}/t", f"{scratch}/c"
    streams.normalized_reviews(spark, f"{folder}/reviews.parquet", words, table, ckpt)
    again = streams.normalized_reviews(spark, f"{folder}/reviews.parquet", words, table, ckpt)
    assert_same_rows(again.collect(), normalize_review_text(t.reviews, words).collect())


@pytest.mark.parametrize("order", [["reviews", "products"], ["products", "reviews"]])
def test_links_in_any_order_of_arrival(spark, order):
    """Later catalogue rows arrive first, so lower row ids take reviews over; every arrival is a restart."""
    folder = data_dir("odd")
    t = Tables(spark, folder)
    scratch = tempfile.mkdtemp(prefix="ratewise-stream-")
    inbox = {name: os.path.join(scratch, "inbox", name) for name in order}
    for name, key in (("reviews", "review_id"), ("products", "product_row_id")):
        os.makedirs(inbox[name])
        _split_into(spark, getattr(t, name), os.path.join(scratch, name), key)
    linked = []
    for part in ("part2", "part1"):
        for name in order:
            _arrive(os.path.join(scratch, name), inbox[name], part)
            got = links.link_reviews(spark, *(inbox[n] for n in ("reviews", "products")), f"{scratch}/t", f"{scratch}/c", files_per_trigger=1)
            linked.append(got.where("product_row_id IS NOT NULL").count())
    assert linked == sorted(linked) and linked[0] == 0 < linked[1]
    assert_same_rows(got.collect(), duck(folder).sql(links.STREAM_LINK_REVIEWS_SQL).fetchall())


def test_a_batch_that_runs_again_changes_nothing(spark):
    scratch = tempfile.mkdtemp(prefix="ratewise-stream-")
    link = links._linker(f"{scratch}/t")
    schema = f"reviews struct<{links.REVIEW}>, products struct<{links.PRODUCT}>"
    batches = [[((1, "A", "u", 5.0), None), ((2, None, "u", 5.0), None)], [(None, ("A", 7, "late")), ((3, "A", "v", 1.0), None)],
               [(None, ("A", 3, None))]]
    for batch_id in (0, 1, 1, 2, 2):
        link(spark.createDataFrame(batches[batch_id], schema), batch_id)
    got = links.latest(spark, f"{scratch}/t/links", "review_id", links.LINK).orderBy("review_id").collect()
    assert [tuple(r) for r in got] == [(1, "A", "u", 5.0, 3, None), (2, None, "u", 5.0, None, None), (3, "A", "v", 1.0, 3, None)]
