"""Words of many texts as 64-bit hashes, computed on whole byte buffers.

A word's hash is a polynomial over its normalised bytes.  Prefix sums give the
value of every word of a buffer at once, so no Python object is made per word.
Buffers are processed in pieces that end at a separator, which bounds memory
whatever the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewise.llm.corpus import filled

PIECE = 1 << 18  # bytes hashed at a time
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def separators(kept: np.ndarray) -> np.ndarray:
    """Byte table for ``hash_words``: kept bytes lower-cased (A to Z only), all others 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 0xFF  # a NUL may be part of a word; UTF-8 has no such byte
    return np.where(kept, table, 0).astype(np.uint8)


def split_at(white_space: str) -> np.ndarray:
    """Byte table under which words end at these ASCII characters only."""
    kept = np.ones(256, dtype=bool)
    kept[[ord(c) for c in white_space]] = False
    return separators(kept)


def letters_and_digits() -> np.ndarray:
    """Byte table under which words are runs of ASCII letters, digits and non-ASCII characters."""
    byte = np.arange(256)
    return separators((byte > 0x7F) | (byte >= 48) & (byte < 58) | (byte >= 65) & (byte < 91) | (byte >= 97) & (byte < 123))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2**64 for i below ``size``."""
    if size > PIECE:
        return _geometric(BASE, size), _geometric(pow(BASE, -1, 1 << 64), size)
    if PIECE not in _powers:
        _powers[PIECE] = _geometric(BASE, PIECE), _geometric(pow(BASE, -1, 1 << 64), PIECE)
    return _powers[PIECE]


def _geometric(ratio: int, size: int) -> np.ndarray:
    out = np.full(size, ratio, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


@dataclass
class Words:
    """Words of a batch of texts: hashes and byte places, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1 indices into ``hashes``
    offsets: np.ndarray  # len(texts) + 1 byte places of the texts in ``data``
    data: np.ndarray

    def of(self, text: int) -> slice:
        return slice(self.first[text], self.first[text + 1])


def hash_words(column: pa.Array, table: np.ndarray) -> Words:
    """Hash the words of every text of a string column under a byte table."""
    ended = pc.binary_join_element_wise(filled(column).cast(pa.large_binary()), pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    buffers = ended.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0] : offsets[-1]] if len(ended) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        body = table[data[at:end]]
        while end < len(data) and not (body == 0).any():  # a word longer than the piece
            end = min(end + len(body), len(data))
            body = table[data[at:end]]
        if end < len(data):
            body = body[: len(body) - int(np.argmax(body[::-1] == 0))]
        parts.append(_hash_piece(body, at))
        at += len(body)
    hashes, starts, ends = (np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (zip(*parts) if parts else ((),) * 3))
    return Words(hashes.astype(np.uint64, copy=False), starts, ends, np.searchsorted(starts, offsets), offsets, data)


def _hash_piece(body: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    powers, inverses = _power_tables(len(body))
    inside = np.zeros(len(body) + 2, dtype=np.int8)
    inside[1:-1] = body != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(body) + 1, dtype=np.uint64)
    np.cumsum(_CODES[body] * powers[: len(body)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts + at, ends + at
