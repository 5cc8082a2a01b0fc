"""An image encoder learned from the stored photos themselves.

The encoder holds the mean of every pixel value and 64 directions at right angles
along which the photos differ most (principal components).  It is fitted once,
stored, and then encodes any photo without a new fit.

Directions are found by subspace iteration (Halko, Martinsson and Tropp 2011):
each pass multiplies some more directions than needed by the photos' covariance
and makes them perpendicular again, until they hold no more variance than before.
A pass adds up one small matrix per task; the photos stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import stored_once, work_dir

WIDTH = 64
SPARE = 32          # further directions that speed up the search
GAIN = 1e-4         # the search ends when a pass adds a smaller share of variance
MOST_PASSES = 30
SEED = 7
AT_ONCE = 256       # images held as numbers of double precision
TABLE = "pixel long, mean double, directions array<double>"


@dataclass(frozen=True)
class Encoder:
    """Pixel means and directions (columns), in order of falling variance."""

    mean: np.ndarray
    directions: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """The encoder as rows, one per pixel value, for storing it."""
        return spark.createDataFrame(pa.table({"pixel": np.arange(len(self.mean)), "mean": self.mean, "directions": list(self.directions)}))

    @classmethod
    def load(cls, table: DataFrame) -> Encoder:
        rows = table.orderBy("pixel").toArrow()
        return cls(rows.column("mean").to_numpy(), np.stack(rows.column("directions").to_numpy()))

    def network(self) -> Callable[[np.ndarray], np.ndarray]:
        """The encoder as a function of pixel rows, for ``images.embed``."""
        return lambda pixels: (pixels - self.mean) @ self.directions

    def encode(self, images: DataFrame) -> DataFrame:
        """(path, features) of decoded images (path, ok, pixels); files that are no images are left out."""
        shared = images.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def features(pixels: pa.Array) -> pa.Array:
            encoder = shared.value
            return pa.array([row for part in _parts(pixels) for row in (_pixels(part) - encoder.mean) @ encoder.directions], pa.list_(pa.float64()))

        return images.where("ok").select("path", features("pixels").alias("features"))


def _pixels(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _parts(images: pa.Array) -> Iterator[pa.Array]:
    """A column of images in pieces, to bound the memory of what is made of them."""
    return (images.slice(at, AT_ONCE) for at in range(0, len(images), AT_ONCE))


def _total(images: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of a matrix that each batch of images contributes, added up per task and then per row."""

    def add(sums: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for row, values in sums:
            total[row] = total[row] + values if row in total else values
        if total:
            yield pa.RecordBatch.from_pydict({"row": pa.array(total, pa.int32()), "values": pa.array(list(total.values()), pa.list_(pa.float64()))})

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(pair for b in batches for images in _parts(b.column(0)) for pair in enumerate(part(_pixels(images))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add((row, values) for b in batches for row, values in zip(b.column(0).to_pylist(), b.column(1).to_numpy(zero_copy_only=False)))

    schema = "row int, values array<double>"
    rows = images.select("pixels").mapInArrow(local, schema).repartition("row").mapInArrow(merge, schema).orderBy("row").toArrow()
    return np.stack(rows.column("values").to_numpy())


def learn(images: DataFrame, width: int = WIDTH, spare: int = SPARE) -> Encoder:
    """Fit an encoder to decoded images (ok, pixels), which are read once per pass."""
    images = images.where("ok")
    if images.isEmpty():
        raise ValueError("there are no images to learn from")
    sums = _total(images, lambda x: np.concatenate([x.sum(0), [len(x)]])[None])[0]
    mean, count = sums[:-1] / sums[-1], sums[-1]
    size = len(mean)
    basis = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, min(size, width + spare))))[0]
    held = 0.0
    for _ in range(MOST_PASSES):
        image = _total(images, lambda x, basis=basis: ((x - mean) @ basis).T @ (x - mean)).T / count
        variance, turn = np.linalg.eigh(basis.T @ image)
        best = np.argsort(-variance)[:width]
        directions, before, held = basis @ turn[:, best], held, variance[best].sum()
        if held - before <= GAIN * held:
            break
        basis = np.linalg.qr(image)[0]
    return Encoder(mean, directions)


def kept_encoder(images: DataFrame, path: str) -> Encoder | None:
    """The encoder stored under ``path``; the first run learns it from decoded images, if there are any."""
    spark = images.sparkSession

    def fit() -> DataFrame:
        decoded = work_dir(spark, "decoded-images")
        images.where("ok").select("ok", "pixels").write.parquet(decoded)
        stored = spark.read.parquet(decoded)
        return spark.createDataFrame([], TABLE) if stored.isEmpty() else learn(stored).table(spark)

    table = stored_once(spark, path, fit)
    return None if table.isEmpty() else Encoder.load(table)
