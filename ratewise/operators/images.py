"""Decode stored images to fixed-size RGB and embed them with an image network.

Decoding runs in Arrow batches on the executors (``mapInPandas``) over only
the columns it needs; embedding uses ``predict_batch_udf``, which loads the
model once per Python worker and feeds it batches of pixel arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.images import decode_png, resize_nearest
from ratewise.session import work_dir

SIZE = 32
DECODED_AT_ONCE = 256  # images held as pixels
DECODED_SCHEMA = "path string, ok boolean, height int, width int, pixels array<float>"


def _decoder(size: int):
    def run(batches):
        for pdf in (b.iloc[at : at + DECODED_AT_ONCE] for b in batches for at in range(0, len(b), DECODED_AT_ONCE)):
            out = {"path": [], "ok": [], "height": [], "width": [], "pixels": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                decoded = decode_png(content)
                out["path"].append(path)
                if decoded is None:
                    out["ok"].append(False)
                    out["height"].append(None)
                    out["width"].append(None)
                    out["pixels"].append(None)
                else:
                    h, w, rgb = decoded
                    out["ok"].append(True)
                    out["height"].append(h)
                    out["width"].append(w)
                    out["pixels"].append(resize_nearest(rgb, size).ravel())
            frame = pd.DataFrame(out)
            frame["height"] = frame["height"].astype("Int32")
            frame["width"] = frame["width"].astype("Int32")
            yield frame

    return run


def decode_resize(files: DataFrame, size: int = SIZE) -> DataFrame:
    """(path, ok, height, width, pixels): size x size x 3 RGB values, row-major; nulls when not an image."""
    return files.select("path", "content").mapInPandas(_decoder(size), DECODED_SCHEMA)


def decode_store(spark: SparkSession, store: str, size: int = SIZE) -> DataFrame:
    """Images stored as files, in the form of ``decode_resize``.

    Spark's own image source decodes JPEG and other formats.  Files that it can't
    read, such as PNG files cut short, go through the decoder of ``decode_resize``.
    Spark lists no empty files, so these are left out.
    """

    @F.arrow_udf("array<float>")
    def pixels(height: pa.Array, width: pa.Array, data: pa.Array) -> pa.Array:
        out = []
        for h, w, body in zip(height.to_pylist(), width.to_pylist(), data.to_pylist()):
            if h <= 0:
                out.append(None)
                continue
            stored = np.frombuffer(body, dtype=np.uint8).reshape(h, w, -1)
            rgb = stored[:, :, 2::-1] if stored.shape[2] > 1 else np.repeat(stored, 3, axis=2)  # stored blue first
            out.append(resize_nearest(rgb, size).ravel())
        return pa.array(out, pa.list_(pa.float32()))

    decodable = F.col("height") > 0
    found = spark.read.format("image").load(store).select("image.*").select(
        _plain_path(F.col("origin")).alias("path"), decodable.alias("ok"), "height", "width",
        F.when(decodable, pixels("height", "width", "data")).alias("pixels"))
    kept = work_dir(spark, "store-images")
    found.write.parquet(kept)
    read = spark.read.parquet(kept).where("ok")
    files = spark.read.format("binaryFile").load(store).select(_plain_path(F.col("path")).alias("path"), "content")
    return read.unionByName(decode_resize(files.join(read.select("path"), "path", "left_anti"), size))


def _plain_path(path: Column) -> Column:
    """A local path without the slashes of an empty host name."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def random_projection_encoder(width: int = 64, seed: int = 0, size: int = SIZE) -> Callable[[], Callable]:
    """A stand-in encoder: fixed random projection of the scaled pixels followed by ReLU.

    It has the shape of a frozen image network (pixels in, non-negative
    features out) but no learned weights; use a real model where one exists.
    """
    def make():
        rng = np.random.default_rng(seed)
        weights = rng.normal(scale=1.0 / np.sqrt(size * size * 3), size=(size * size * 3, width)).astype(np.float32)

        def predict(pixels: np.ndarray) -> np.ndarray:
            return np.maximum((pixels / 255.0) @ weights, 0.0)

        return predict

    return make


def embed(decoded: DataFrame, make_predict_fn: Callable[[], Callable], width: int, size: int = SIZE,
          batch_size: int = 256) -> DataFrame:
    """(path, encoder features) for every decodable image, batch by batch on the executors."""
    model = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                              input_tensor_shapes=[[size * size * 3]])
    usable = decoded.where(F.col("ok"))
    return usable.select("path", model(F.col("pixels")).alias("features"))
