"""PNG decoding and resizing against pixels the test itself encodes."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from ratewise.functions.images import decode_png, resize_nearest
from ratewise.operators import images


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _filter_row(ftype: int, row: np.ndarray, prev: np.ndarray, bpp: int) -> bytes:
    row, prev = row.astype(np.int32), prev.astype(np.int32)
    out = np.zeros_like(row)
    for i in range(len(row)):
        a = row[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        if ftype == 0:
            pred = 0
        elif ftype == 1:
            pred = a
        elif ftype == 2:
            pred = b
        elif ftype == 3:
            pred = (a + b) // 2
        else:
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
        out[i] = (row[i] - pred) & 0xFF
    return bytes([ftype]) + out.astype(np.uint8).tobytes()


def encode_png(values: np.ndarray, ctype: int, palette: np.ndarray | None = None) -> bytes:
    h, w = values.shape[:2]
    flat = values.reshape(h, -1).astype(np.uint8)
    bpp = flat.shape[1] // w
    raw, prev = b"", np.zeros(flat.shape[1], dtype=np.uint8)
    for r in range(h):
        raw += _filter_row(r % 5, flat[r], prev, bpp)
        prev = flat[r]
    body = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
    if palette is not None:
        body += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return body + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


@pytest.fixture
def rng():
    return np.random.default_rng(5)


def test_rgb_with_every_filter(rng):
    img = rng.integers(0, 256, size=(11, 7, 3))
    h, w, rgb = decode_png(encode_png(img, 2))
    assert (h, w) == (11, 7)
    assert np.array_equal(rgb, img)


def test_grey_alpha_and_palette(rng):
    grey = rng.integers(0, 256, size=(5, 6))
    _, _, rgb = decode_png(encode_png(grey[:, :, None], 0))
    assert np.array_equal(rgb, np.repeat(grey[:, :, None], 3, axis=2))
    rgba = rng.integers(0, 256, size=(4, 3, 4))
    _, _, rgb = decode_png(encode_png(rgba, 6))
    assert np.array_equal(rgb, rgba[:, :, :3])
    palette = rng.integers(0, 256, size=(4, 3))
    idx = rng.integers(0, 4, size=(3, 5))
    _, _, rgb = decode_png(encode_png(idx[:, :, None], 3, palette))
    assert np.array_equal(rgb, palette[idx])


def test_truncated_keeps_whole_rows(rng):
    img = rng.integers(1, 256, size=(20, 8, 3))
    data = encode_png(img, 2)
    cut = data[: len(data) * 2 // 3]
    h, w, rgb = decode_png(cut)
    assert (h, w) == (20, 8)
    kept = int((rgb.reshape(20, -1).any(axis=1)).sum())
    assert 0 < kept < 20
    assert np.array_equal(rgb[:kept], img[:kept])
    assert not rgb[kept:].any()


def test_not_images():
    assert decode_png(b"") is None
    assert decode_png(None) is None
    # A made-up error page standing in for a failed download.
    assert decode_png(b"<html><body>404 Not Found</body></html>") is None


def test_resize_picks_nearest_source_pixels():
    src = np.arange(3 * 5 * 3).reshape(3, 5, 3)
    out = resize_nearest(src, 4)
    for r in range(4):
        for c in range(4):
            assert np.array_equal(out[r, c], src[int((r + 0.5) * 3 / 4), int((c + 0.5) * 5 / 4)])


def test_decode_job(spark, rng):
    img = rng.integers(0, 256, size=(40, 6, 3))
    rows = [("file:/x/a.jpg", encode_png(img, 2)), ("file:/x/b.JPG", b""), ("file:/x/c.png", b"<html>")]
    df = spark.createDataFrame(rows, "path string, content binary")
    out = {r["path"]: r for r in images.decode_resize(df).collect()}
    assert out["file:/x/a.jpg"]["ok"] and out["file:/x/a.jpg"]["height"] == 40
    assert np.array_equal(np.array(out["file:/x/a.jpg"]["pixels"]).reshape(32, 32, 3), resize_nearest(img))
    assert not out["file:/x/b.JPG"]["ok"] and out["file:/x/b.JPG"]["pixels"] is None
    assert not out["file:/x/c.png"]["ok"]
    embedded = images.embed(images.decode_resize(df), images.random_projection_encoder(8), 8).collect()
    assert len(embedded) == 1 and len(embedded[0]["features"]) == 8 and min(embedded[0]["features"]) >= 0


def test_few_decoded_images_are_held_at_a_time():
    files = pd.DataFrame({"path": [str(i) for i in range(600)], "content": [b""] * 600})
    sizes = [len(frame) for frame in images._decoder(images.SIZE)(iter([files]))]
    assert sum(sizes) == 600 and max(sizes) <= images.DECODED_AT_ONCE
