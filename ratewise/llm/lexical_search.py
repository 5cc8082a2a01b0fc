"""Rank documents for many text queries by the terms they share.

A term counts more the fewer documents hold it, and the more often it occurs in
a document for its length (Okapi BM25 with k1 = 1.2 and b = 0.25, in whole
numbers, so that sums don't depend on their order):

    w     = floor(1000 ln((2 N + 2) / (2 df + 1)))
    m     = 75 + (25 n N) div L
    score = sum of w * ((10^9 tf) div (1000 tf + 12 m)) over the query's terms

for N documents with L terms in all, n terms in the document, df documents that
hold the term, and tf of its occurrences in the document.

Documents are read once.  What they hold of the queries' terms is stored; from
that come the corpus statistics and then the scores.  All queries are scored
together: ``query_sharing`` adds up terms that several queries have in common
once per document.  Every task keeps its best documents per query only.

Queries are taken in groups of about ``GROUP_TERMS`` terms, so their number isn't
bounded by memory.  Terms are compared by 64-bit hashes: with 10^5 query terms
and 10^9 different words in the documents, the chance that any word is taken for
a query term is about 10^-5.

Defined cases: a null or empty text has no terms and is no result; it doesn't
count for N either; a query without terms has no results; queries with the same
id and text are one; of equal scores the smallest document id comes first;
repeated documents are all ranked; empty tables give an empty result; other
columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import arrow_type, read_table, slices, stored
from ratewise.llm.query_sharing import SharedSums, share
from ratewise.llm.word_hash import hash_words, letters_and_digits

TOP = 20
GROUP_TERMS = 100_000
CELLS = 1 << 21  # term and node values held at a time
WORDS = letters_and_digits()
POSTINGS = "key {}, n long, terms array<int>, counts array<int>"


def _bags(texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
    """The distinct terms of some queries as sorted hashes, and each query as places among them."""
    words = hash_words(texts, WORDS)
    terms, places = np.unique(words.hashes, return_inverse=True)
    return terms, [places[words.of(i)].tolist() for i in range(len(texts))]


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Per text: number of words, and the places and counts of the given terms in it."""
    words = hash_words(texts, WORDS)
    sizes = np.diff(words.first)
    place = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
    known = terms[place] == words.hashes if len(terms) else np.zeros(len(place), dtype=bool)
    owner = np.repeat(np.arange(len(texts)), sizes)[known]
    pairs, counts = np.unique(owner * max(len(terms), 1) + place[known], return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * max(len(terms), 1)).astype(np.int32)
    held = pa.array((pairs % max(len(terms), 1)).astype(np.int32)), pa.array(counts.astype(np.int32))
    return sizes, *(pa.ListArray.from_arrays(pa.array(ends), values) for values in held)


def term_postings(docs: DataFrame, terms: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What each document holds of some terms (sorted hashes): key, n, terms, counts."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = _postings(batch.column(1)[part], shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(found[0], pa.int64()), *found[1:]], ["key", "n", "terms", "counts"])

    return docs.select(key, text).mapInArrow(run, POSTINGS.format(docs.schema[key].dataType.simpleString()))


def _document_counts(postings: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term, counted per task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(pc.list_flatten(batch.column(0)).to_numpy(zero_copy_only=False), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "df"])

    found = postings.select("terms").mapInArrow(run, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(terms, dtype=np.int64)
    out[found.column("term").to_numpy()] = found.column("df").to_numpy()
    return out


def _blocks(postings: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(postings), rows):
        yield postings.slice(start, rows)


def _scores(block: pa.RecordBatch, weights: np.ndarray, plan: SharedSums, documents: int, length: int) -> np.ndarray:
    """Scores of a block of documents, one row per query."""
    lists = block.column("terms")
    owner = np.repeat(np.arange(len(block)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    term = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    count = pc.list_flatten(block.column("counts")).to_numpy(zero_copy_only=False).astype(np.int64)
    m = 75 + 25 * block.column("n").to_numpy() * documents // length
    values = np.zeros((plan.terms, len(block)), dtype=np.int64)
    values[term, owner] = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * m[owner]))
    return plan.evaluate(values)


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query by score, then key."""
    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("key", "ascending")]))
    query = found.column("query").to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < top))


def rank_group(docs: DataFrame, queries: pa.Table, top: int, key: str, text: str) -> DataFrame:
    """The best documents for a group of queries (columns name and text): query, key, score, rank."""
    spark = docs.sparkSession
    terms, bags = _bags(queries.column("text").combine_chunks())
    asked = [i for i, bag in enumerate(bags) if bag]
    postings = stored(term_postings(docs, terms, key, text), "term-postings")
    documents, length = postings.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _document_counts(postings, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    plan = spark.sparkContext.broadcast((share([bags[i] for i in asked], len(terms)), weights))
    rows = max(1, CELLS // max(1, len(terms) + sum(map(len, bags))))
    schema = pa.schema([("query", pa.int64()), ("key", arrow_type(docs, key)), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weight = plan.value
        best, least = schema.empty_table(), np.ones(len(asked), dtype=np.int64)
        for block in (b for batch in batches for b in _blocks(batch, rows)):
            scores = _scores(block, weight, sums, documents, length)
            query, row = np.nonzero(scores >= least[:, None])
            if not len(query):
                continue
            found = pa.table([pa.array(query), block.column("key").take(pa.array(row)), pa.array(scores[query, row])], schema=schema)
            best = _best(pa.concat_tables([best, found]), top)
            held = best.column("query").to_numpy()
            last = np.searchsorted(held, np.arange(len(asked)), side="right") - 1
            full = np.bincount(held, minlength=len(asked)) == top
            least[full] = best.column("score").to_numpy()[last[full]]
        yield from best.combine_chunks().to_batches()

    if not asked or not length:
        found = postings.limit(0).select(F.lit(0).cast("long").alias("query"), "key", F.lit(0).cast("long").alias("score"))
    else:
        kind = docs.schema[key].dataType.simpleString()
        found = postings.where("size(terms) > 0").mapInArrow(run, f"query long, key {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    places = spark.createDataFrame([(i, asked[i]) for i in range(len(asked))], "query long, place long")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(places), "query").select("place", "key", "score", "rank")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
                   query: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` documents of every query with a score above 0: query, rank, key, score."""
    spark = docs.sparkSession
    asked = queries.select(F.col(query).alias("query"), F.col(query_text).alias("text")).distinct()
    length = asked.agg(F.sum(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")))).first()[0] or 0
    groups = max(1, math.ceil(length / GROUP_TERMS))
    dealt = stored(asked.withColumn("part", F.pmod(F.xxhash64("query", "text"), F.lit(groups))), "queries")
    out = None
    for part in range(groups):
        rows = dealt.where(F.col("part") == part).select("query", "text").toArrow()
        names = spark.createDataFrame(pa.table({"place": pa.array(range(len(rows)), pa.int64()), "query": rows.column("query")}))
        found = rank_group(docs, rows, top, key, text).join(F.broadcast(names), "place").select(
            F.col("query").alias(query), "rank", F.col("key").alias("found_key"), "score")
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("found_key", key)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that say most of what each benchmark item says."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return rank_documents(read_table(spark, folder), items)
