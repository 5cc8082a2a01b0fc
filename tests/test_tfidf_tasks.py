"""The work of a task stays the same as documents and their terms grow in number."""

from pyspark.sql import functions as F

from ratewise.operators import tfidf


def tasks_of(rows, doc_id="review_id"):
    placed = rows.select(doc_id, F.spark_partition_id().alias("task")).distinct().collect()
    documents = {row[0] for row in placed}
    assert len(placed) == len(documents)  # none is split
    return {row.task for row in placed}


def test_terms_are_counted_in_more_tasks_for_more_documents(spark, monkeypatch):
    docs = spark.range(400).select(F.col("id").alias("review_id"), F.lit("warm soft warm").alias("text"))
    monkeypatch.setattr(tfidf, "DOCS_PER_TASK", 10)
    counts = tfidf.term_counts(docs, "review_id", "text")
    assert len(tasks_of(counts)) > 25
    assert {tuple(r) for r in counts.select("term", "tf").distinct().collect()} == {("warm", 2), ("soft", 1)}


def test_weights_are_made_in_more_tasks_for_more_terms(spark, monkeypatch):
    docs = spark.range(400).select(F.col("id").alias("review_id"), F.lit("warm soft").alias("text"))
    monkeypatch.setattr(tfidf, "TERMS_PER_TASK", 20)
    counts = tfidf.term_counts(docs, "review_id", "text")
    weights = tfidf.weigh(counts, tfidf.fit(docs, "text").vocabulary, "review_id")
    assert len(tasks_of(weights)) > 25
    assert {round(r.weight, 6) for r in weights.collect()} == {0.707107}


def test_a_document_in_several_rows_is_counted_as_one(spark):
    docs = spark.createDataFrame([(1, "warm"), (1, "warm soft"), (2, None)], "review_id long, text string")
    rows = tfidf.term_counts(docs, "review_id", "text").collect()
    assert sorted(map(tuple, rows)) == [(1, "soft", 1), (1, "warm", 2)]
