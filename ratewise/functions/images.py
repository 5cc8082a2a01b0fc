"""Decoding of stored image bytes and nearest-neighbour resizing, per file.

Stored files are PNG whatever their suffix.  The decoder reads the header,
inflates the image data that is present and undoes the per-row filters; a
truncated file keeps every row that arrived whole and the rest stay 0.
Grey is repeated into three channels, a palette is looked up, and alpha is
dropped without blending.  Anything else (empty files, error pages) is
reported as not an image.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunks(data: bytes):
    at = len(PNG_SIGNATURE)
    while at + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[at:at + 8])
        body = data[at + 8:at + 8 + length]
        yield kind, body
        if kind == b"IEND":
            return
        at += 12 + length


def _add_predictions(kind: int, line: bytes, above: bytes, bpp: int) -> bytearray:
    """Undo the average (3) or Paeth (4) filter, where every byte depends on the one restored before it."""
    cur = bytearray(bpp) + line  # zeros stand left of the first pixel
    above = bytes(bpp) + above
    for i in range(bpp, len(cur)):
        left, up = cur[i - bpp], above[i]
        if kind == 3:
            pred = (left + up) >> 1
        else:
            corner = above[i - bpp]
            pa, pb, pc = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
            pred = left if pa <= pb and pa <= pc else up if pb <= pc else corner
        cur[i] = (cur[i] + pred) & 0xFF
    return cur[bpp:]


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-row filters of every complete row; missing rows stay 0."""
    out = np.zeros((height, stride), dtype=np.uint8)
    above = np.zeros(stride, dtype=np.uint8)
    for r in range(min(height, len(raw) // (stride + 1))):
        start = r * (stride + 1)
        kind = raw[start]
        line = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=start + 1)
        if kind == 0:
            out[r] = line
        elif kind == 1:
            out[r] = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).ravel()
        elif kind == 2:
            out[r] = line + above
        elif kind in (3, 4):
            out[r] = np.frombuffer(_add_predictions(kind, line.tobytes(), above.tobytes(), bpp), dtype=np.uint8)
        else:
            break
        above = out[r]
    return out


def decode_png(data: bytes | None):
    """(height, width, rgb uint8 array of shape (height, width, 3)) or None when not a readable PNG."""
    if not data or not data.startswith(PNG_SIGNATURE):
        return None
    header, palette, idat = None, None, []
    for kind, body in _chunks(data):
        if kind == b"IHDR" and len(body) >= 13:
            header = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"PLTE":
            palette = np.frombuffer(body[: len(body) // 3 * 3], dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        return None
    width, height, depth, ctype, _, _, interlace = header
    if ctype not in CHANNELS or depth not in (8, 16) or interlace != 0 or width == 0 or height == 0:
        return None
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error:
        return None
    samples = CHANNELS[ctype] * (depth // 8)
    pixels = _unfilter(raw, height, width * samples, samples)
    values = pixels.reshape(height, width, samples)
    if depth == 16:
        values = values[:, :, 0::2]
    ch = CHANNELS[ctype]
    if ctype == 3:
        if palette is None:
            return None
        idx = np.minimum(values[:, :, 0], len(palette) - 1)
        rgb = palette[idx]
    elif ch in (1, 2):
        rgb = np.repeat(values[:, :, :1], 3, axis=2)
    else:
        rgb = values[:, :, :3]
    return height, width, rgb


def resize_nearest(rgb: np.ndarray, size: int = 32) -> np.ndarray:
    """Target pixel (r, c) takes source (floor((r + 0.5) h / size), floor((c + 0.5) w / size))."""
    h, w = rgb.shape[:2]
    rows = np.floor((np.arange(size) + 0.5) * h / size).astype(int)
    cols = np.floor((np.arange(size) + 0.5) * w / size).astype(int)
    return rgb[rows][:, cols].astype(np.float32)
