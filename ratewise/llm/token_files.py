"""Write the token ids of a corpus as Huffman-coded files and read them back.

Texts are encoded once and their ids stored.  Ids are counted over the whole
corpus, which gives one canonical, length-limited Huffman code for all files.
Coded documents are then put in order of their keys and packed into blocks that
can be read on their own.

A token folder holds

* ``codebook``: one row per id that occurs, with its code length in bits;
* ``blocks``: Parquet rows of consecutive documents: their keys and numbers of
  ids, the coded bits, and a bit offset for every 128th id of each document.
  ``part`` numbers ascend with the keys, and ``first_id`` counts the ids of the
  part before the block.

Defined cases: a null text is encoded as empty, so only the end id remains;
repeated keys keep all their rows side by side; null keys come first; an empty
table gives files without blocks; other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import filled, read_table, slices
from ratewise.llm.huffman import STRIDE, Codebook, checkpoint_runs, code_lengths
from ratewise.llm.text_encoder import TextEncoder
from ratewise.session import work_dir

END_ID = 0
BLOCK_IDS = 1 << 18
GROUP_BYTES = 1 << 22  # of texts encoded at a time
TOKENIZER = "byte_bpe_50k.json"
BLOCKS = ("part int, first_id long, keys array<long>, sizes array<long>, checkpoints binary, payload binary")
_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks for the splits it has learnt."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ids of every text, its end id included, as little-endian 32-bit integers.

    The last of some neighbouring rows also holds ``counts``: the ids that occur in them, then how often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for rows in slices(batch.column(1), GROUP_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, sizes = encoder.encode(filled(part.column(1)))
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                cuts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * 4
                column = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids)])
                counts = np.bincount(ids)
                used = np.flatnonzero(counts)
                held = [None] * (len(part) - 1) + [np.concatenate([used, counts[used]]).astype("<u4").tobytes()]
                yield pa.RecordBatch.from_arrays([part.column(0), column, pa.array(held, pa.binary())], ["key", "ids", "counts"])

    return docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(run, "key long, ids binary, counts binary")


def count_ids(coded: DataFrame) -> DataFrame:
    """How often each id occurs; one row per id, at most the vocabulary's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, dtype=np.int64)
        for row in (row for batch in batches for row in batch.column(0)):
            ids, times = np.frombuffer(row.as_py(), dtype="<u4").reshape(2, -1)
            if ids[-1] >= len(counts):
                counts = np.concatenate([counts, np.zeros(ids[-1] + 1 - len(counts), dtype=np.int64)])
            counts[ids] += times
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    return coded.where("counts is not null").select("counts").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _codebook(rows: pd.DataFrame) -> Codebook:
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, dtype=np.uint8)
    lengths[rows["id"].to_numpy(dtype=np.int64)] = rows["bits"]
    return Codebook(lengths)


def _compress(coded: DataFrame, book) -> DataFrame:
    """Huffman-coded bytes of every document with the bit offsets of its checkpoints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 100):
                part = batch.slice(lo, 100)
                rows = part.column("ids").to_pylist()
                sizes = np.array([len(r) // 4 for r in rows], dtype=np.int64)
                payload, starts, offsets = book.value.encode(np.frombuffer(b"".join(rows), dtype="<u4"), sizes)
                first = np.cumsum(sizes) - sizes
                stops = [offsets[f : f + n : STRIDE].astype("<i8").tobytes() for f, n in zip(first, sizes)]
                bits = [payload[a:b].tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("part"), part.column("key"), pa.array(sizes), pa.array(stops, pa.binary()), pa.array(bits, pa.binary())],
                    ["part", "key", "size", "stops", "bits"])

    return coded.mapInArrow(run, "part int, key long, size long, stops binary, bits binary")


def _pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive documents of a part."""
    schema = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("checkpoints", pa.binary()), ("payload", pa.binary())])
    part, first, held, ids = None, 0, [], 0

    def block() -> pa.RecordBatch:
        starts = np.cumsum([0] + [len(r["bits"]) * 8 for r in held])
        stops = [np.frombuffer(r["stops"], dtype="<i8") + s for r, s in zip(held, starts)]
        return pa.RecordBatch.from_pylist([{
            "part": part, "first_id": first, "keys": [r["key"] for r in held], "sizes": [r["size"] for r in held],
            "checkpoints": np.concatenate(stops).astype("<i8").tobytes(), "payload": b"".join(r["bits"] for r in held)}], schema)

    for batch in rows:
        for at in range(len(batch)):
            row = {name: batch.column(name)[at].as_py() for name in ("part", "key", "size", "stops", "bits")}
            if held and (row["part"] != part or ids >= BLOCK_IDS):
                yield block()
                first, held, ids = (first + ids if row["part"] == part else 0), [], 0
            part = row["part"]
            held.append(row)
            ids += row["size"]
    if held:
        yield block()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, in ascending order of their keys, under ``path``."""
    spark = docs.sparkSession
    ids_path = work_dir(spark, "token-ids")
    encode_texts(docs, tokenizer, end_id, key, text).write.option("compression", "zstd").parquet(ids_path)
    coded = spark.read.parquet(ids_path)

    counts = count_ids(coded).toPandas()  # at most one row per id of the vocabulary
    dense = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    dense[counts["id"].to_numpy(dtype=np.int64)] = counts["n"]
    lengths = code_lengths(dense)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "bits": lengths[used].astype(np.int32)}), "id long, bits int") \
        .coalesce(1).write.parquet(f"{path}/codebook")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(coded.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    # Keys below the first cut, nulls among them, form part 0.
    part = F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("key"))), F.lit(0)) if cuts else F.lit(0)
    placed = _compress(coded.withColumn("part", F.greatest(part, F.lit(0)).cast("int")), spark.sparkContext.broadcast(Codebook(lengths)))
    ordered = placed.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "key")
    ordered.mapInArrow(_pack, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: key, start (ids of all documents before it), size, and ids (unsigned, little-endian)."""
    book = spark.sparkContext.broadcast(_codebook(spark.read.parquet(f"{path}/codebook").toPandas()))
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                sizes = np.array(row["sizes"], dtype=np.int64)
                ids = book.value.decode(row["payload"], np.frombuffer(row["checkpoints"], dtype="<i8"), checkpoint_runs(sizes))
                ends = np.cumsum(sizes)
                cuts = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                column = pa.Array.from_buffers(pa.binary(), len(sizes), [None, cuts, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array(row["keys"], pa.int64()),
                     pa.array(row["first_id"] + ends - sizes), pa.array(sizes), column], ["part", "key", "place", "size", "ids"])

    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    totals = blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = totals.select("part", F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("before"))
    return (
        blocks.mapInArrow(run, "part int, key long, place long, size long, ids binary")
        .join(F.broadcast(before), "part")
        .select("key", (F.col("before") + F.col("place")).alias("start"), "size", "ids")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and return a digest of every document's ids."""
    path = work_dir(spark, "token-files")
    write_tokens(read_table(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.col("size").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
