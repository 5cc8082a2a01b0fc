"""Stream sources and the keyed result tables that streaming aggregations maintain.

An aggregation runs in update mode; every micro-batch writes the keys it
changed to ``<table>/batch_id=<n>``.  Writing a batch replaces that batch's
folder, so a batch replayed after a restart is not counted twice, and the
current value of a key is its row from the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of one table, with its declared schema.

    ``path`` is the folder new files arrive in; a single file is streamed as
    its folder filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def run_keyed(updates: DataFrame, table: str, checkpoint: str) -> None:
    """Run an update-mode aggregation to the end of the available input."""
    query = (updates.writeStream.outputMode("update").foreachBatch(batch_writer(table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest(spark: SparkSession, table: str, key: str, schema: str) -> DataFrame:
    """The current row of every key: its row from the highest batch."""
    try:
        batches = spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    cols = [c.split()[0] for c in schema.split(",")]
    values = [c for c in cols if c != key]
    picked = batches.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in values])
