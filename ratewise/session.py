"""Session helpers: a local session for development and shared work folders.

Jobs that cut lineage or write intermediate tables need a folder that every
executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session, never invented here.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def local_session(cores: int = 8, shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume.

    AQE stays on so that joins whose smaller side turns out small at run time
    become broadcast joins, skewed join partitions are split, and small shuffle
    partitions are coalesced.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ratewise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables, the same in every session.

    This is the folder that ``spark.checkpoint.dir`` names, not the random
    subfolder that Spark adds to it for each context, so a later session finds
    what an earlier one stored.  Without that setting the context's checkpoint
    folder is used, or else one in the warehouse folder, with a warning.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            sc.setCheckpointDir(configured)
        return configured
    if not current.isDefined():
        fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ratewise_checkpoints"
        log.warning("spark.checkpoint.dir is unset; using %s", fallback)
        sc.setCheckpointDir(fallback)
        return fallback
    return current.get()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "work", *parts, uuid.uuid4().hex])


def stored_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept under ``path``, which the first run to finish it has stored.

    A run that was stopped while writing leaves an unfinished copy, which is
    ignored; the table is then made again beside it.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
    if found:
        return spark.read.parquet(min(f.getPath().getParent().toString() for f in found))
    copy = f"{path}/{uuid.uuid4().hex}"
    make().write.parquet(copy)
    return spark.read.parquet(copy)


def files_key(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of all files in a folder, which changes when any of them is replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()
