"""Counting quotient filters as column values.

A 64-bit fingerprint is split into a quotient (its leading bits) and a
remainder.  The filter keeps the remainders in fingerprint order; one bitmap
marks the quotients that occur and another the last remainder of each
quotient's run, which is enough to restore every fingerprint.  Counters are
kept beside the remainders that occur more than once.

A filter is cut into blocks of ``2 ** BLOCK_BITS`` quotients, one row each, so
filters of different partitions are merged block by block.  Merging loses
nothing: it sorts the remainders together and adds the counters of equal ones.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_BITS = 12
SCHEMA = "block long, occupied binary, run_ends binary, remainders binary, repeated binary, counters binary"


def quotient_bits(expected: int) -> int:
    """Quotient bits for about one fingerprint per quotient, in whole blocks."""
    return max(BLOCK_BITS, math.ceil(math.log2(max(expected, 1))))


def _remainder_bytes(bits: int) -> int:
    return -(-(64 - bits) // 8)


def build(fingerprints: np.ndarray, bits: int, counts: np.ndarray | None = None) -> list[dict]:
    """Blocks of the filter that holds these fingerprints (unsigned 64-bit, in any order)."""
    if counts is None:
        values, counts = np.unique(fingerprints, return_counts=True)
    else:
        values = fingerprints
    shift = np.uint64(64 - bits)
    quotients = (values >> shift).astype(np.int64)
    remainders = values & np.uint64((1 << (64 - bits)) - 1)
    blocks = quotients >> BLOCK_BITS
    cuts = np.flatnonzero(np.diff(blocks)) + 1
    width = _remainder_bytes(bits)
    rows = []
    for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(values)]):
        if lo == hi:
            continue
        q = quotients[lo:hi] & ((1 << BLOCK_BITS) - 1)
        occupied = np.zeros(1 << BLOCK_BITS, dtype=bool)
        occupied[q] = True
        repeated = np.flatnonzero(counts[lo:hi] > 1)
        rows.append({
            "block": int(blocks[lo]),
            "occupied": np.packbits(occupied).tobytes(),
            "run_ends": np.packbits(np.r_[q[1:] != q[:-1], True]).tobytes(),
            "remainders": remainders[lo:hi].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            "repeated": repeated.astype("<u4").tobytes(),
            "counters": counts[lo:hi][repeated].astype("<u8").tobytes(),
        })
    return rows


def read_block(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of one block in ascending order, and how often each was added."""
    width = _remainder_bytes(bits)
    packed = np.frombuffer(row["remainders"], dtype=np.uint8).reshape(-1, width)
    wide = np.zeros((len(packed), 8), dtype=np.uint8)
    wide[:, :width] = packed
    remainders = wide.view("<u8").ravel()
    ends = np.unpackbits(np.frombuffer(row["run_ends"], dtype=np.uint8))[: len(remainders)]
    runs = np.cumsum(ends) - ends
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], dtype=np.uint8)))[runs]
    quotients = quotients.astype(np.uint64) + np.uint64(row["block"] << BLOCK_BITS)
    counts = np.ones(len(remainders), dtype=np.int64)
    counts[np.frombuffer(row["repeated"], dtype="<u4")] = np.frombuffer(row["counters"], dtype="<u8")
    return (quotients << np.uint64(64 - bits)) | remainders, counts


def merge(rows: list[dict], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and summed counts of several filters' blocks of the same number."""
    parts = [read_block(r, bits) for r in rows]
    values, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    counts = np.zeros(len(values), dtype=np.int64)
    np.add.at(counts, where, np.concatenate([p[1] for p in parts]))
    return values, counts
