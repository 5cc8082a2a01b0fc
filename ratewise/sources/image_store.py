"""The image store: listing stored files and downloading missing ones.

Downloads run on the executors.  Pending targets are spread over a bounded
number of tasks (the concurrency against the image servers); each task
fetches its targets in turn through a transport, retrying https requests.
A 200 answer is written unchanged to a temporary name in the store and then
renamed, so a retried task never leaves a half-written file under a target
name.  The status of every target is written once, so later actions on the
result never fetch again.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.paths import last_segment

Transport = Callable[[str, float], tuple[int, bytes]]

STATUS_SCHEMA = "file_name string, asin string, url string, status string"
RETRIES = 5
TIMEOUT = 120.0


def urllib_transport(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url``: (HTTP status, body).  Raises when no answer arrives."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as err:
        return err.code, b""


def list_store(spark: SparkSession, store: str) -> DataFrame:
    """(path, length, modificationTime) of the files directly inside ``store``; content is not read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(store)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(store)
    return listing.select("path", "length", "modificationTime")


def _local(store: str) -> str:
    if store.startswith("file://"):
        return store[len("file://"):]
    if store.startswith("file:"):
        return store[len("file:"):]
    return store


def _write_atomic(store: str, name: str, body: bytes) -> None:
    if "://" in store and not store.startswith("file:"):
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(store)
        tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(tmp) as out:
            out.write(body)
        filesystem.move(tmp, f"{root}/{name}")
        return
    root = _local(store)
    os.makedirs(root, exist_ok=True)
    tmp = os.path.join(root, f".{name}.{uuid.uuid4().hex}.tmp")
    with open(tmp, "wb") as out:
        out.write(body)
    os.replace(tmp, os.path.join(root, name))


def _fetcher(store: str, transport: Transport, retries: int, timeout: float):
    def run(batches):
        for pdf in batches:
            statuses = []
            for name, url in zip(pdf["file_name"], pdf["url"]):
                if not url or "/" in name:
                    statuses.append("failed")
                    continue
                attempts = 1 + (retries if url.startswith("https://") else 0)
                answer = None
                for _ in range(attempts):
                    try:
                        answer = transport(url, timeout)
                        break
                    except Exception:
                        answer = None
                if answer is None:
                    statuses.append("failed")
                elif answer[0] == 200:
                    _write_atomic(store, name, answer[1])
                    statuses.append("fetched")
                else:
                    statuses.append("missing")
            yield pd.DataFrame({"file_name": pdf["file_name"], "asin": pdf["asin"], "url": pdf["url"],
                                "status": statuses})

    return run


def fetch_pending(pending: DataFrame, store: str, transport: Transport = urllib_transport, retries: int = RETRIES,
                  timeout: float = TIMEOUT, concurrency: int | None = None) -> DataFrame:
    """Fetch every pending target into ``store``; one status row per target (lazy)."""
    tasks = concurrency or pending.sparkSession.sparkContext.defaultParallelism
    spread = pending.select("file_name", "asin", "url").repartition(tasks, "file_name")
    return spread.mapInPandas(_fetcher(store, transport, retries, timeout), STATUS_SCHEMA)


def sync(targets: DataFrame, stored: DataFrame, store: str, status_path: str,
         transport: Transport = urllib_transport, concurrency: int | None = None) -> DataFrame:
    """Statuses of all targets: 'present' when stored under its exact name, else the fetch outcome.

    ``stored`` lists stored files by ``path``.  The statuses are written to
    ``status_path`` and read back, so the downloads happen exactly once.
    """
    names = stored.select(last_segment(F.col("path")).alias("file_name")).distinct()
    present = targets.join(names, "file_name", "left_semi").withColumn("status", F.lit("present"))
    pending = targets.join(names, "file_name", "left_anti")
    fetched = fetch_pending(pending, store, transport, concurrency=concurrency)
    present.select("file_name", "asin", "url", "status").unionByName(fetched).write.mode("overwrite").parquet(
        status_path)
    return targets.sparkSession.read.parquet(status_path)


def status_counts(statuses: DataFrame) -> dict[str, int]:
    return {r["status"]: r["count"] for r in statuses.groupBy("status").count().collect()}
