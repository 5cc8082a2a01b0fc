"""Reading corpus tables and storing intermediate ones where every executor finds them."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ratewise.session import work_dir
from ratewise.sources.tables import spread


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One corpus table of a folder, spread over the cores when it arrives as a single split."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later stages then start from files that survive a lost executor, several
    branches can read them without recomputing, and Spark knows their size
    when it chooses between broadcast and shuffle joins.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filled(column: pa.Array) -> pa.Array:
    """The column with nulls as empty strings."""
    return pc.fill_null(column, "")


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text, a null as none."""
    return filled(column).cast(pa.binary()).to_pylist()


def slices(column: pa.Array, most: int = 1 << 21) -> Iterator[slice]:
    """Cut a text column into runs of rows with about ``most`` bytes each, or one longer text, to bound memory.

    After the last run Arrow gives back the memory that it keeps for later use, as
    a worker stays alive beside others.
    """
    sizes = pc.binary_length(filled(column)).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
    pa.default_memory_pool().release_unused()


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    """The Arrow type of a column."""
    return df.select(column).limit(0).toArrow().schema.field(0).type


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of record batches one by one, as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def packed(rows: Iterable[dict], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``size`` rows, made while they are read."""
    rows = iter(rows)
    while held := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_pylist(held, schema)
