"""Small hand-worked cases for single operators."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratewise.functions import text as tx
from ratewise.operators import catalog, encoding, filters, image_features as imf, tfidf
from ratewise.sources import ingest
from ratewise.sources.tables import PRODUCTS, REVIEWS


def test_empty_text_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, ""), (3, "a", None)], "id long, a string, b string")
    assert sorted(r["id"] for r in filters.drop_all_null(df, ["a", "b"]).collect()) == [2, 3]


def test_manifest_fallback_and_empty_lists(spark):
    rows = [(1, "P1", None, ["https://example.com/a._S_.jpg"]), (2, "P2", [], ["https://example.com/b.jpg"]),
            (3, "P3", ["http://x/y/photo.JPG?v=2"], None), (4, "P4", ["https://x/noext"], None)]
    df = spark.createDataFrame(rows, "product_row_id long, asin string, imageURLHighRes array<string>, "
                                     "imageURL array<string>")
    got = {r["product_row_id"]: r["file_name"] for r in catalog.image_manifest(df).collect()}
    assert got == {1: "P1.jpg", 3: "P3.JPG?v=2", 4: "P4"}


def test_first_row_gets_the_first_file(spark):
    products = spark.createDataFrame([(1, "A"), (2, "A")], "product_row_id long, asin string")
    feats = spark.createDataFrame([("file:/s/A.png", "e", [2.0]), ("file:/s/A.jpg", "e", [1.0])],
                                  "path string, encoder string, features array<float>")
    got = {r["product_row_id"]: r["image"] for r in imf.attach_image_features(products, feats).collect()}
    assert got == {1: [1.0], 2: None}


def test_text_cases(spark):
    df = spark.createDataFrame([(["a b", "c"], "Don't buy T-shirts, size 10. It's GREAT!"),
                                (None, "Can't fit cafés and/or shoes..."), ([], "123 !!!")],
                               "d array<string>, t string")
    out = df.select(tx.flatten_text(F.col("d")).alias("flat"),
                    tx.keep_words(tx.tokenize(F.col("t")), []).alias("words")).collect()
    assert [r["flat"] for r in out] == ["a b c", None, ""]
    assert [r["words"] for r in out] == [["do", "buy", "size", "it", "great"], ["ca", "fit", "cafés", "shoes"], []]
    lemmas = spark.createDataFrame([("shoes dresses feet running",)], "t string").select(
        tx.normalize(F.col("t"), [], ["shoe", "dress", "foot"], {"feet": "foot"}).alias("n")).first()["n"]
    assert lemmas == "shoe dress foot running"
    pooled = spark.createDataFrame([("a", None, "b")], "x string, y string, z string").select(
        tx.pool(F.col("x"), F.col("y"), F.col("z")).alias("p")).first()["p"]
    assert pooled == "a  b"


def test_tfidf_case(spark):
    docs = spark.createDataFrame([(1, "red shoe red"), (2, "red hat"), (3, "x")], "id long, t string")
    counts = tfidf.term_counts(docs, "id", "t")
    fitted = tfidf.fit(docs, "t")
    idf = {r["term"]: r["idf"] for r in fitted.vocabulary.collect()}
    assert idf == pytest.approx({"red": 1.287682, "hat": 1.693147, "shoe": 1.693147}, abs=1e-6)
    w = {(r["id"], r["term"]): r["weight"] for r in tfidf.weigh(counts, fitted.vocabulary, "id").collect()}
    assert w == pytest.approx({(1, "red"): 0.835592, (1, "shoe"): 0.549351, (2, "hat"): 0.795961,
                               (2, "red"): 0.605349}, abs=1e-6)
    vectors = {r["id"]: (r["terms"], r["weights"]) for r in tfidf.sparse_vectors(
        docs, tfidf.weigh(counts, fitted.vocabulary, "id"), "id").collect()}
    assert vectors[3] == ([], [])
    assert vectors[1][0] == [1, 2]


def test_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("P2",), ("P10",), ("p1",), ("P2",), (None,)], "v string")
    assert {r["value"]: r["code"] for r in encoding.encode_values(df, "v").collect()} == {"P10": 0, "P2": 1, "p1": 2}


def test_standardize_with_population_std(spark):
    df = spark.createDataFrame([("a", [1.0, 5.0]), ("b", [3.0, 5.0])], "path string, features array<float>")
    out = {r["path"]: r["image"] for r in imf.standardize(df, imf.feature_stats(df)).collect()}
    assert out == {"a": [-1.0, 0.0], "b": [1.0, 0.0]}


def test_json_ingest_round_trip_and_failfast(spark):
    scratch = tempfile.mkdtemp(prefix="ratewise-ingest-")
    good = os.path.join(scratch, "reviews.json.gz")
    records = [{"review_id": 1, "asin": "B1", "reviewerID": "A1", "overall": 5.0, "reviewText": " Nice ",
                "summary": "", "unixReviewTime": 1500000000},
               {"review_id": 2, "asin": None, "overall": 3.0, "unixReviewTime": None}]
    with gzip.open(good, "wt") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    out = ingest.ingest_reviews(spark, good, os.path.join(scratch, "typed"), fmt="json").orderBy("review_id").collect()
    assert out[0]["reviewText"] == " Nice " and out[0]["summary"] == "" and out[0]["review_ts"] is not None
    assert out[1]["asin"] is None and out[1]["review_ts"] is None
    bad = os.path.join(scratch, "bad.json")
    with open(bad, "w") as f:
        f.write('{"review_id": 1}\n{"review_id": \n')
    with pytest.raises(Exception):
        ingest.read_records(spark, bad, REVIEWS, fmt="json").collect()
    products = os.path.join(scratch, "products.json")
    with open(products, "w") as f:
        f.write(json.dumps({"product_row_id": 1, "asin": "B1", "description": ["", "x"], "imageURL": []}) + "\n")
    row = ingest.typed_products(ingest.read_records(spark, products, PRODUCTS, fmt="json")).first()
    assert row["description"] == ["", "x"] and row["imageURL"] == [] and row["imageURLHighRes"] is None
