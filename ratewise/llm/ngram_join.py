"""Find documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; documents form groups through links.

1. Every text becomes a set of 64-bit shingle hashes.  Equal sets are one node
   from here on, so exact copies cost nothing more.
2. Sizes are cut into bands.  Two sets that link differ in at most ``d``
   shingles, a number fixed by their sizes.  Shingles are dealt into more than
   ``d`` parts by their hash, so at most ``d`` of a set's filled parts are missing
   in the other one.  The first ``d + 1`` filled parts of both then have one in
   common.
3. Every set has a bitmap signature that holds the parity of its shingles per bit.
   The number of bits in which two signatures differ bounds their overlap from
   above.  Sets that share a part and pass this test are candidates.  Without it,
   common phrases would tie most texts of a large corpus together.
4. Candidates that hang together are compared in tiles: blocks of sets of one
   band.  Pairs whose signatures pass are settled by intersecting the sorted
   hashes.  Pairs already joined through others are skipped.

Large sets have hundreds of parts, of which ``PARTS`` are used.  Each part of a
linked pair is equal with probability 1/e or more, so the chance to miss a pair
at the very threshold is below 1e-9, and far smaller above it.  Small sets use
as many parts as they need, and nothing is missed.  Empty parts say nothing about
a text and would tie unlike ones together; only the rare set that fills no more
than ``d`` parts uses them.

Defined cases: a text with fewer words than a shingle has its whole word
sequence as its one shingle; a null or empty text has none and links with
nothing; repeated rows are copies of each other; an empty table gives an empty
result; columns other than key and text are not read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.components import components
from ratewise.llm.corpus import read_table, slices, stored
from ratewise.llm.word_hash import hash_words, mix, split_at

WORDS = split_at(" \t\n\v\f\r")
PARTS = 48
SPARE_PARTS = 8
BROADCAST_ROWS = 1_000_000  # of three 64-bit numbers
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1 << 20
SIGNATURE_BITS = 1 << 12  # at most, while looking for candidates
SKETCH = "key long, n_shingles long, node long, tiles array<struct<tile:int,keys:array<long>,signature:binary>>"


@dataclass(frozen=True)
class Likeness:
    """Shingle length in words, and the least similarity as a fraction, over / under."""

    words: int = 5
    over: int = 4
    under: int = 5

    def edges(self) -> np.ndarray:
        """Lower sizes of the bands.  Smaller sets link only when they are equal."""
        edges = [max(1, self.over // (self.under - self.over))]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] * 3 // 2, -(-edges[-1] * self.under // self.over), edges[-1] + 1))
        return np.array(edges, dtype=np.int64)

    def differing(self, sizes):
        """Most shingles in which two linked sets may differ, given the sum of their sizes."""
        return sizes * (self.under - self.over) // (self.under + self.over)

    def tiles(self, size: int, edges: np.ndarray) -> list[int]:
        """The band of a set, and the next one if sets there may be near enough."""
        band = int(np.searchsorted(edges, size, side="right")) - 1
        if band < 0:
            return []
        return [band, band + 1] if size * self.under >= self.over * int(edges[band + 1]) else [band]

    def parts(self, tile: int, edges: np.ndarray) -> int:
        return int(self.differing(2 * (int(edges[tile + 1]) - 1))) + 1 + SPARE_PARTS

    def most_differing(self, size: int, tile: int, edges: np.ndarray) -> int:
        """Most shingles in which a set of this size may differ from one linked to it in a tile."""
        return self.differing(size + min(size * self.under // self.over, int(edges[tile + 1]) - 1))


def pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Batches cut into smaller ones, so that what is made of their texts stays small too."""
    for batch in batches:
        for part in slices(batch.column(text)):
            yield batch.slice(part.start, part.stop - part.start)


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    words = hash_words(column, WORDS)
    for i in range(len(column)):
        own = words.hashes[words.of(i)]
        if len(own) < length:
            whole = mix(np.cumsum(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)))[-1:])
            yield whole
            continue
        joined = np.zeros(len(own) - length + 1, dtype=np.uint64)
        for at in range(length):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + own[at : len(own) - length + 1 + at]
        yield np.unique(mix(joined))


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)))
    return int(mix(np.array([total + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def part_keys(shingles: np.ndarray, tile: int, parts: int, differing: int) -> np.ndarray:
    """Hashes of the parts by which a set finds those that differ in at most ``differing`` shingles."""
    place = (shingles % np.uint64(parts)).astype(np.int64)
    used = np.flatnonzero(np.bincount(place, minlength=parts))
    if differing >= PARTS:
        used = used[used < PARTS]
    elif len(used) > differing:
        used = used[: differing + 1]
    else:
        used = np.arange(parts)
    sums = np.zeros(parts, dtype=np.uint64)
    np.add.at(sums, place, mix(shingles ^ np.uint64(0x9FB21C651E98DF25)))
    return mix(sums[used] + used.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(tile << 32)).view(np.int64)


def sketch(docs: DataFrame, law: Likeness, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size, set hash and part hashes of every document."""
    edges = law.edges()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.struct([("tile", pa.int32()), ("keys", pa.list_(pa.int64())), ("signature", pa.binary())])
        for batch in pieces(batches, "text"):
            sizes, nodes, tiles = [], [], []
            for own in shingle_sets(batch.column(1), law.words):
                sizes.append(len(own))
                nodes.append(node_of(own))
                tiles.append([{"tile": t, "keys": part_keys(own, t, law.parts(t, edges), law.most_differing(len(own), t, edges)),
                               "signature": _signatures([own], min(SIGNATURE_BITS, 1 << (4 * law.parts(t, edges)).bit_length())).tobytes()}
                              for t in law.tiles(len(own), edges)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(tiles, pa.list_(tile))],
                                             ["key", "n_shingles", "node", "tiles"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, SKETCH)


def _signatures(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """Parity of each set's shingles per bit, as rows of 64-bit words."""
    out = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, own in zip(out, sets):
        row[:] = np.packbits(np.bincount(((own >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)
    return out.view(np.uint64)


def near_in_parts(part: np.ndarray, size: np.ndarray, signatures: np.ndarray, law: Likeness) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of sets that share a part and have near signatures, given rows in order of their part.

    Pairs already joined through others are left out.
    """
    joined = np.arange(len(part))
    for step in range(1, len(part)):
        a = np.flatnonzero(part[step:] == part[:-step])
        if len(a) == 0:
            return
        a = a[joined[a] != joined[a + step]]
        differing = np.bitwise_count(signatures[a] ^ signatures[a + step]).sum(axis=1, dtype=np.int64)
        a = a[differing <= law.differing(size[a] + size[a + step])]
        joined[a] = joined[a + step] = np.minimum(joined[a], joined[a + step])
        yield a, a + step


def candidates(sketches: DataFrame, law: Likeness) -> DataFrame:
    """Pairs (a, b) of sets that share a part and may be linked, without those joined through others.

    All sets of a part that more than ``BLOCK_SETS`` share are joined untested.
    """
    signed = sketches.select("node", "n_shingles", F.inline("tiles"))
    parts = signed.select("node", "tile", F.explode("keys").alias("part"))
    shared = stored(parts.groupBy("part").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").select("part"), "shared-parts")
    sharers = stored(parts.join(shared, "part").distinct(), "part-sharers")
    signatures = signed.join(sharers.select("node").distinct(), "node", "left_semi").groupBy("node", "tile").agg(
        F.first("n_shingles").alias("size"), F.first("signature").alias("signature"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            tile, part, node, size = (rows.column(c).to_numpy() for c in ("tile", "part", "node", "size"))
            edges = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)]
            for start, end in itertools.pairwise(edges):
                signatures = np.frombuffer(b"".join(rows.column("signature")[start:end].to_pylist()), dtype=np.uint64).reshape(end - start, -1)
                for a, b in near_in_parts(part[start:end], size[start:end], signatures, law):
                    yield pairs(node[start:end][a], node[start:end][b])

        held, crowded = None, None  # rows of the last part; the part and a set of it, once it has too many
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if crowded:
                own = int(np.searchsorted(rows.column("part").to_numpy() != crowded[0], True))
                yield pairs(np.full(own, crowded[1]), rows.column("node").to_numpy()[:own])
                rows = rows.slice(own)
                if len(rows) == 0:
                    continue
                crowded = None
            rows = pa.concat_tables([held, rows]) if held else rows
            part = rows.column("part").to_numpy()
            last = len(part) - int(np.searchsorted(part[::-1] != part[-1], True))
            yield from settle(rows.slice(0, last))
            held = rows.slice(last)
            if len(held) > BLOCK_SETS:
                node = held.column("node").to_numpy()
                yield pairs(np.full(len(node), node[0]), node)
                held, crowded = None, (part[-1], node[0])
        if held:
            yield from settle(held)

    ordered = sharers.join(signatures, ["node", "tile"]).select("tile", "part", "node", "size", "signature").repartition("part").sortWithinPartitions("tile", "part", "node")
    return ordered.mapInArrow(run, "a long, b long")


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = i = parent[parent[i]]
    return i


def links_in_tile(nodes: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, law: Likeness) -> list[tuple[int, int]]:
    """Links that join the sets of a tile, without those between sets joined already.

    A tile of two blocks compares across them only; each block has a tile of its own.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, blocks, sets = nodes[order], blocks[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    widest = int(law.differing(2 * sizes[-1]))
    signatures = _signatures(sets, 1 << max(6, (8 * widest).bit_length()))
    across = len(np.unique(blocks)) > 1
    parent, joined, links = list(range(len(sets))), np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * law.under // law.over, side="right"))
        if end <= i + 1:
            continue
        differing = np.bitwise_count(signatures[i + 1 : end] ^ signatures[i]).sum(axis=1, dtype=np.int64)
        near = (differing <= law.differing(sizes[i] + sizes[i + 1 : end])) & (joined[i + 1 : end] != joined[i])
        if across:
            near &= blocks[i + 1 : end] != blocks[i]
        for j in (np.flatnonzero(near) + i + 1).tolist():
            a, b = _root(parent, i), _root(parent, j)
            if a == b:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common * law.under >= law.over * (sizes[i] + sizes[j] - common):
                parent[b] = a
                joined[joined == joined[j]] = joined[i]
                links.append((int(nodes[i]), int(nodes[j])))
    return links


def compare(docs: DataFrame, chosen: DataFrame, law: Likeness, key: str, text: str) -> DataFrame:
    """Links between the chosen sets; ``chosen`` has a key, node and cluster for each."""
    edges = law.edges()
    schema = "node long, cluster long, tile int, size long, shingles binary"
    names, kinds = ["node", "cluster", "tile", "size", "shingles"], [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            known = zip(shingle_sets(batch.column("text"), law.words), *(batch.column(c).to_pylist() for c in ("node", "cluster")))
            rows = [(node, cluster, tile, len(own), memoryview(own).cast("B")) for own, node, cluster in known if node_of(own) == node
                    for tile in law.tiles(len(own), edges)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    own_text = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    if chosen.count() <= BROADCAST_ROWS:  # else the texts are shuffled to the candidates
        chosen = F.broadcast(chosen)
    members = stored(own_text.join(chosen, "key").select("node", "cluster", "text").mapInArrow(run, schema), "candidate-sets")
    sizes = stored(members.groupBy("cluster", "tile").agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("shingles")).where("sets > 1").select(
        "cluster", "tile", F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")), "tile-sizes")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tiles = (
        members.join(sizes, ["cluster", "tile"]).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )

    def settle(tile: pa.Table) -> pa.Table:
        nodes, first = np.unique(tile.column("node").to_numpy(), return_index=True)
        own = tile.take(pa.array(first))
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in own.column("shingles")]
        links = links_in_tile(nodes, sets, own.column("block").to_numpy(), law) if len(nodes) > 1 else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    grouped = tiles.select("cluster", "tile", "low", "high", "node", "block", "shingles").groupBy("cluster", "tile", "low", "high")
    return grouped.applyInArrow(settle, "a long, b long")


def near_groups(docs: DataFrame, law: Likeness = Likeness(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles and component, the smallest key of its group."""
    sketches = stored(sketch(docs, law, key, text), "shingle-sketches")
    sets = stored(sketches.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("first_key")), "shingle-sets")
    clusters = components(candidates(sketches, law))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    chosen = stored(sets.join(clusters, "node").select(F.col("first_key").alias("key"), "node", F.col("root").alias("cluster")), "candidates")
    roots = components(compare(docs, chosen, law, key, text))
    placed = sets.join(roots, "node", "left").select("node", "first_key", F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("first_key").alias("component"))
    named = stored(placed.join(lowest, "root").select("node", "component"), "set-groups")
    return (
        sketches.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(named, "node", "left")
        .select("key", "n_shingles", F.coalesce("component", "key").alias("component"))
    )


def drop_near_copies(docs: DataFrame, law: Likeness = Likeness(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of each group only."""
    gone = near_groups(docs, law, key, text).where("key <> component").select(F.col("key").alias(key))
    return docs.join(stored(gone, "near-copies"), key, "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    found = near_groups(read_table(spark, folder), Likeness(words=3, over=9, under=10))
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
