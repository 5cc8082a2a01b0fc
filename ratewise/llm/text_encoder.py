"""Token ids of whole texts, with words encoded once.

A byte-level BPE tokenizer splits a text before it merges bytes, and a single
space before a word always starts a new split.  So a text's ids are the ids of
its space-separated pieces in a row, and each distinct piece needs encoding only
once; a worker keeps the pieces it has met.  Where white space stands on both sides of a
space this does not hold; such texts, those with added tokens in them, and
those of other kinds of tokenizers, are encoded whole.
"""

from __future__ import annotations

import json
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# The splits of byte-level tokenizers: contractions, letters, numbers, other signs, white space.
SPLITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class is the same in every version of Unicode; pieces with others leave splitting to the tokenizer.
SETTLED = "^[\t\n\r!-~¡-ɏ]+$"
# Byte-level tokenizers write byte b as a printable character: itself where it has one, else 256 onwards in order.
BYTE_SIGNS = np.arange(256, dtype="<u4")
_unprintable = np.array([b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b >= 174)])
BYTE_SIGNS[_unprintable] = 256 + np.arange(len(_unprintable))
DIVIDER = "\0"
BYTE_SIGNS[ord(DIVIDER)] = ord(DIVIDER)  # never in settled pieces
MAX_KEPT = 1_000_000  # splits, and pieces, kept from group to group; all forgotten when there are more


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def _pick(ids: np.ndarray, sizes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The ids of the given entries in a row, where ``ids`` holds ``sizes`` ids of each entry."""
    counts = sizes[entries]
    shift = (np.cumsum(sizes) - sizes)[entries] - (np.cumsum(counts) - counts)
    return ids[np.repeat(shift, counts) + np.arange(int(counts.sum()))]


class TextEncoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            definition = f.read()
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        self._forget()
        self._forget_pieces()

    def _forget_pieces(self) -> None:
        self.pieces: dict[str, int] = {}
        self.piece_ids = np.zeros(0, dtype=np.uint32)
        self.piece_sizes = np.zeros(0, dtype=np.int64)

    def _forget(self) -> None:
        self.splits: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.sizes = np.zeros(0, dtype=np.int64)  # number of ids of each split

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        rows = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(r) for r in rows], dtype=np.int64)
        return np.fromiter(chain.from_iterable(rows), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _settled(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``whole``, for settled pieces without outer white space, each with a space before it."""
        if not pieces:
            return self.whole([])
        splits = SPLITS.findall(" " + " ".join(pieces))
        missing = set(splits).difference(self.splits)
        if len(self.splits) + len(missing) > MAX_KEPT:
            self._forget()
            missing = set(splits)
        self._learn(list(missing))
        order = np.fromiter(map(self.splits.__getitem__, splits), dtype=np.int64, count=len(splits))
        starts = np.flatnonzero(np.fromiter((s[0] == " " for s in splits), dtype=bool, count=len(splits)))
        return _pick(self.ids, self.sizes, order), np.add.reduceat(self.sizes[order], starts)

    def _learn(self, splits: list[str]) -> None:
        """Merge the bytes of new splits."""
        if not splits:
            return
        merge = self.tokenizer.model.tokenize
        ids: list[int] = []
        sizes: list[int] = []
        text = np.frombuffer(DIVIDER.join(splits).encode(), dtype=np.uint8)
        for signs in BYTE_SIGNS[text].tobytes().decode("utf-32-le").split(DIVIDER):
            tokens = merge(signs)
            ids.extend([t.id for t in tokens])
            sizes.append(len(tokens))
        self.splits.update(zip(splits, range(len(self.splits), len(self.splits) + len(splits))))
        self.ids = np.concatenate([self.ids, np.array(ids, dtype=np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.array(sizes, dtype=np.int64)])

    def _keep(self, pieces: list[str]) -> np.ndarray:
        """Encode settled pieces that aren't kept yet; their places among the kept ones."""
        places = np.arange(len(self.pieces), len(self.pieces) + len(pieces))
        ids, sizes = self._settled(pieces)
        self.pieces.update(zip(pieces, places.tolist()))
        self.piece_ids, self.piece_sizes = np.concatenate([self.piece_ids, ids]), np.concatenate([self.piece_sizes, sizes])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``whole``, for a column without nulls."""
        if not self.by_piece or not len(texts):
            return self.whole(_strings(texts))
        split = pc.split_pattern(texts, " ")
        lengths = pc.list_value_length(split).to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        slots = coded.indices.to_numpy()
        heads = np.cumsum(lengths) - lengths  # the piece before the first space has no space of its own
        follows = np.ones(len(slots), dtype=bool)
        follows[heads] = False

        pieces = _strings(coded.dictionary)
        known = np.fromiter(map(self.pieces.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        new = np.flatnonzero(known < 0)
        opens, closes = np.zeros((2, len(pieces)), dtype=bool)  # no kept piece has outer white space
        opens[new] = [not pieces[i] or pieces[i][0].isspace() for i in new]
        closes[new] = [not pieces[i] or pieces[i][-1].isspace() for i in new]
        clash = np.flatnonzero(closes[slots[:-1]] & opens[slots[1:]] & follows[1:]) + 1
        unsafe = np.zeros(len(texts), dtype=bool)
        unsafe[np.searchsorted(heads, clash, side="right") - 1] = True
        for token in self.added:
            unsafe |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)

        # Entries: kept pieces, other pieces that follow a space, then one per text for its head, or for all of it where unsafe.
        follows &= np.repeat(~unsafe, lengths)
        used = np.zeros(len(pieces), dtype=bool)
        used[slots[follows]] = True
        new = new[used[new]]
        settled = pc.match_substring_regex(coded.dictionary.take(pa.array(new)), SETTLED).to_numpy(zero_copy_only=False) & ~opens[new] & ~closes[new]
        near, far = new[settled], new[~settled]
        if len(self.pieces) + len(near) > MAX_KEPT:
            self._forget_pieces()
            near = np.union1d(near, np.flatnonzero(used & (known >= 0)))
            known[:] = -1
        known[near] = self._keep([pieces[i] for i in near])
        known[far] = len(self.pieces) + np.arange(len(far))
        first = [texts[i].as_py() if whole else pieces[slots[head]] for i, (head, whole) in enumerate(zip(heads, unsafe))]
        parts = [(self.piece_ids, self.piece_sizes), self.whole([" " + pieces[i] for i in far]), self.whole(first)]
        entries = known[slots]
        entries[heads] = len(self.pieces) + len(far) + np.arange(len(texts))
        follows[heads] = True

        ids, sizes = (np.concatenate(p) for p in zip(*parts))
        return _pick(ids, sizes, entries[follows]), np.add.reduceat(np.where(follows, sizes[entries], 0), heads)
