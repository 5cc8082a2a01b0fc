"""Canonical, length-limited Huffman codes for token ids.

Code lengths come from global id counts by package-merge, which gives the
shortest total length under a limit.  Codes are canonical: the lengths alone
restore them.  The limit keeps decoding to one table look-up per id.

Every document starts on a byte boundary and has a checkpoint, the bit offset
of its next id, every ``STRIDE`` ids.  Decoding runs all stretches between
checkpoints side by side.
"""

from __future__ import annotations

import numpy as np

LIMIT = 16
STRIDE = 128


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits per symbol; 0 for symbols that never occur.  A limit too small for the symbols is raised."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        at = np.argsort(merged, kind="stable")
        levels.append(at < len(leaves))
        merged = merged[at]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Codebook:
    """Codes and decoding table for given code lengths by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        self.width = max(1, int(lengths.max(initial=1)))
        order = used[np.argsort(self.lengths[used], kind="stable")]
        spans = 1 << (self.width - self.lengths[order])  # table entries per code
        first = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = first >> (self.width - self.lengths[order])
        self.table = np.zeros(1 << self.width, dtype=np.uint32)
        self.table[: spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits of documents with ``sizes`` ids each: all bytes, byte starts by document, bit offsets of ids in theirs."""
        bits = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        document_bytes = -(-(ends[firsts[1:]] - ends[firsts[:-1]]) // 8)
        starts = np.concatenate([[0], np.cumsum(document_bytes)])
        offsets = ends[:-1] - np.repeat(ends[firsts[:-1]], sizes)
        place = offsets + np.repeat(starts[:-1] * 8, sizes)
        word = place >> 5
        value = self.codes[ids] << (64 - (place & 31) - bits).astype(np.uint64)
        size = int(starts[-1]) // 4 + 3
        # Bits of different ids never overlap, so sums below 2**53 are exact.
        packed = np.bincount(word, weights=(value >> np.uint64(32)).astype(np.float64), minlength=size)[:size]
        packed[1:] += np.bincount(word, weights=(value & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=size)[: size - 1]
        return packed.astype(">u4").view(np.uint8)[: starts[-1]], starts, offsets

    def decode(self, payload: bytes, checkpoints: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """All ids in order; ``runs`` has the number of ids after each checkpoint, ``STRIDE`` at most."""
        data = np.frombuffer(payload + bytes(STRIDE * self.width // 8 + 8), dtype=np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = checkpoints.astype(np.int64)
        out = np.empty((len(at), STRIDE), dtype=np.uint32)
        mask = (1 << self.width) - 1
        for step in range(int(runs.max(initial=0))):
            peek = (window[at >> 3] >> (32 - self.width - (at & 7)).astype(np.uint32)) & np.uint32(mask)
            out[:, step] = ids = self.table[peek]
            at += self.lengths[ids]
        return out[np.arange(STRIDE) < runs[:, None]]


def checkpoint_runs(sizes: np.ndarray) -> np.ndarray:
    """Ids after each checkpoint, for documents with ``sizes`` ids each."""
    stops = -(-sizes // STRIDE)
    runs = np.full(int(stops.sum()), STRIDE, dtype=np.int64)
    last = np.cumsum(stops) - 1
    filled = sizes > 0
    runs[last[filled]] = sizes[filled] - (stops[filled] - 1) * STRIDE
    return runs
