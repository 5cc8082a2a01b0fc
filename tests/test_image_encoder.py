"""The learned encoder against a full decomposition, and images read from a store on disk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ratewise.functions.images import resize_nearest
from ratewise.operators import image_encoder, images
from ratewise.plans import jobs
from ratewise.sources.tables import Tables

from .conftest import data_dir
from .test_images import encode_png


def check(pixels, features, width):
    """Laws of a principal-component encoding; rows of both arrays belong together."""
    centred = pixels - pixels.mean(0)
    most = np.linalg.svd(centred, compute_uv=False)[:width] ** 2
    scale = max(most.sum(), 1.0)
    assert np.abs(features.sum(0)).max() < 1e-6 * scale
    spread = features.T @ features
    assert np.abs(spread - np.diag(np.diag(spread))).max() < 1e-8 * scale
    assert (np.diff(np.diag(spread)) < 1e-8 * scale).all()
    assert np.trace(spread) >= 0.99 * most.sum()
    near = np.linalg.norm(np.diff(features, axis=0), axis=1) <= np.linalg.norm(np.diff(pixels, axis=0), axis=1) + 1e-6
    assert near.all()


def test_stored_photos(spark):
    folder = data_dir("sf0.01")
    encoded = {r.path: r.features for r in jobs.learn_image_encoder(spark, folder).collect()}
    decoded = images.decode_resize(Tables(spark, folder).image_files)
    pixels = {r.path: r.pixels for r in decoded.where("ok").collect()}
    assert encoded.keys() == pixels.keys()
    check(np.array([pixels[p] for p in sorted(pixels)]), np.array([encoded[p] for p in sorted(pixels)]), 64)
    # Later files are encoded by what was stored.
    kept = jobs._photo_encoder(spark, folder, decoded.limit(0))
    assert np.allclose(kept.directions.T @ kept.directions, np.eye(64), atol=1e-9)
    again = kept.encode(decoded.limit(5)).collect()
    assert all(np.allclose(r.features, encoded[r.path], atol=1e-6) for r in again)
    embedded = jobs.embed_images(spark, folder).collect()
    assert len(embedded) == len(encoded) and all(np.allclose(r.features, encoded[r.path], atol=1e-2) for r in embedded)


@pytest.mark.parametrize("count", [1, 3, 200])
def test_few_and_noisy_photos(spark, count):
    rng = np.random.default_rng(count)
    pixels = rng.integers(0, 256, (count, 48)).astype(float)
    rows = [(str(i), i % 9 != 5, p.tolist()) for i, p in enumerate(pixels)]
    photos = spark.createDataFrame(rows, "path string, ok boolean, pixels array<float>")
    found = image_encoder.learn(photos, 8, 4).encode(photos).collect()
    kept = [i for i in range(count) if i % 9 != 5]
    assert sorted(int(r.path) for r in found) == kept
    features = {int(r.path): r.features for r in found}
    check(pixels[kept], np.array([features[i] for i in kept]), 8)


def test_nothing_to_learn_from(spark, tmp_path):
    empty = spark.createDataFrame([("a", False, None)], "path string, ok boolean, pixels array<float>")
    assert image_encoder.kept_encoder(empty, str(tmp_path / "e")) is None


def test_store_with_jpeg_files(spark, tmp_path):
    rng = np.random.default_rng(2)
    smooth = np.add.outer(np.arange(40) * 3, np.arange(48) * 2)[:, :, None] + np.array([0, 20, 40])
    jvm = spark.sparkContext._jvm
    for name, kind in (("photo.jpg", "jpg"), ("photo.bmp", "bmp")):
        picture = jvm.java.awt.image.BufferedImage(48, 40, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
        for y in range(40):
            for x in range(48):
                r, g, b = (int(v) for v in smooth[y, x])
                picture.setRGB(x, y, (r << 16) | (g << 8) | b)
        assert jvm.javax.imageio.ImageIO.write(picture, kind, jvm.java.io.File(str(tmp_path / name)))
    colour, grey, alpha = rng.integers(0, 256, (9, 7, 3)), rng.integers(0, 256, (9, 7, 1)), rng.integers(0, 256, (9, 7, 4))
    stored = {"colour.png": encode_png(colour, 2), "grey.jpg": encode_png(grey, 0), "alpha.png": encode_png(alpha, 6), "empty.jpg": b"",
              "page.jpg": b"<html>", "cut.png": encode_png(rng.integers(1, 256, (200, 90, 3)), 2)[:30_000]}
    for name, body in stored.items():
        (tmp_path / name).write_bytes(body)
    found = {r.path.rsplit("/", 1)[1]: r for r in images.decode_store(spark, str(tmp_path)).collect()}
    del stored["empty.jpg"]
    assert found.keys() == {"photo.jpg", "photo.bmp", *stored}
    assert found["photo.bmp"].pixels == resize_nearest(smooth).ravel().tolist()
    assert np.abs(np.array(found["photo.jpg"].pixels) - resize_nearest(smooth).ravel()).mean() < 4  # JPEG loses a little
    assert (found["photo.jpg"].height, found["photo.jpg"].width) == (40, 48)
    same = images.decode_resize(spark.createDataFrame(list(stored.items()), "path string, content binary")).collect()
    for r in same:
        f = found[r.path]
        assert (f.ok, f.height, f.width, f.pixels) == (r.ok, r.height, r.width, r.pixels), r.path


def test_few_images_are_held_as_numbers_at_a_time():
    parts = [part.to_pylist() for part in image_encoder._parts(pa.array(range(600)))]
    assert sum(parts, []) == list(range(600)) and max(map(len, parts)) <= image_encoder.AT_ONCE
