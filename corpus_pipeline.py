"""Turn a raw corpus into training data, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
stores each result as Parquet and hands it to the next stage; all stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontamination, mixing, ngram_join, quality, token_files
from ratewise.llm.corpus import read_table, stored
from ratewise.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality.train_on(docs, labels.where(~quality.held_out()))
    return quality.add_quality(docs, model, name="_score").where(F.col("_score") >= quality.THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_copies(docs).select(docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that are mostly benchmark text."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    cut = decontamination.cut_passages(docs, items)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mixing.mix(docs).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mixture as token files and list the documents in them."""
    path = work_dir(spark, "training-tokens")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    return token_files.read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.col("size").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmarks),
    ("source mixture", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
