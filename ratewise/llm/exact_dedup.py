"""Find documents with equal texts.

Texts are equal when they are the same after lower-casing A to Z.  Each
partition counts the fingerprints of its texts in a counting quotient filter;
the filters are merged block by block.  A fingerprint counted once proves its
text unique.  Texts behind the others are compared byte for byte by grouping
on the text itself; equal texts are folded within each task before they are
shuffled, so a text that fills a third of the corpus is one row per task.

Of equal texts the row with the largest id stays.

Defined cases: a null text counts as empty, and empty texts are equal; rows
repeated with the same id are copies of each other and are all marked as kept
when theirs is the largest id; an empty table gives an empty result; other
columns are not read.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import quotient_filter as qf
from ratewise.llm.corpus import read_table, stored, text_bytes

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
FILTER_ROWS = 1 << 20  # fingerprints a task gathers before it emits a filter


def _digests(bodies: list[bytes]) -> tuple[pa.Array, pa.Array]:
    digests = [hashlib.sha256(b).digest() for b in bodies]
    return pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()), pa.array(digests, pa.binary())


def fingerprint_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, SHA-256 digest and 64-bit fingerprint of every normalised text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, digests = _digests([b.translate(LOWER) for b in text_bytes(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), prints, digests], ["key", "fingerprint", "digest"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, fingerprint long, digest binary")


def repeated_fingerprints(prints: DataFrame, expected: int) -> DataFrame:
    """Fingerprints that occur more than once, by merging one quotient filter per task."""
    bits = qf.quotient_bits(expected)
    schema = pa.schema([(n, pa.int64() if n == "block" else pa.binary()) for n in
                        ("block", "occupied", "run_ends", "remainders", "repeated", "counters")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= FILTER_ROWS:
                yield pa.RecordBatch.from_pylist(qf.build(np.concatenate(held), bits), schema)
                held = []
        if sum(map(len, held)):
            yield pa.RecordBatch.from_pylist(qf.build(np.concatenate(held), bits), schema)

    def merge(blocks: pa.Table) -> pa.Table:
        values, counts = qf.merge(blocks.to_pylist(), bits)
        return pa.table({"fingerprint": values[counts > 1].view(np.int64), "copies": counts[counts > 1]})

    filters = prints.select("fingerprint").mapInArrow(count, qf.SCHEMA)
    return filters.groupBy("block").applyInArrow(merge, "fingerprint long, copies long")


def equal_texts(docs: DataFrame, suspects: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts among documents whose fingerprint is in ``suspects``: digest, largest key, size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [b.translate(LOWER) for b in text_bytes(batch.column(1))]
            prints, digests = _digests(bodies)
            yield pa.RecordBatch.from_arrays([batch.column(0), prints, digests, pa.array(bodies, pa.binary())],
                                             ["key", "fingerprint", "digest", "body"])

    kind = docs.schema[key].dataType.simpleString()
    bodies = docs.select(key, text).mapInArrow(run, f"key {kind}, fingerprint long, digest binary, body binary")
    return (
        bodies.join(suspects.select("fingerprint"), "fingerprint", "left_semi")
        .groupBy("digest", "body").agg(F.max("key").alias("keep_key"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("body")
    )


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, keep_key, group_size, kept, digest."""
    prints = stored(fingerprint_texts(docs, key, text), "text-fingerprints")
    suspects = stored(repeated_fingerprints(prints, prints.count()), "repeated-fingerprints")
    groups = stored(equal_texts(docs, suspects, key, text), "equal-texts")
    kept = F.coalesce("keep_key", "key")
    return prints.join(groups, "digest", "left").select(
        "key", kept.alias("keep_key"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("key") == kept, F.lit(True)).alias("kept"), "digest")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the copies that go."""
    gone = find_copies(docs, key, text).where(~F.col("kept")).select(F.col("key").alias(key))
    return docs.join(gone, key, "left_anti")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text."""
    found = find_copies(read_table(spark, folder))
    return found.select(F.col("key").alias("doc_id"), F.col("keep_key").alias("keep_id"), "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
