"""Score the quality of documents from the lines they are made of.

A linear-chain conditional random field labels every line good or bad from its
own surface features and those of the lines before and after it.  A document's
quality is the mean probability that its lines are good, weighted by their
length, turned into the probability of a good document by a logistic curve.

Only whole documents have labels.  Training starts with every line labelled as
its document; lines of bad documents that the field then takes for good ones
are relabelled, and the field is fitted again.  It is fitted on ``SAMPLE``
labelled documents at most, chosen by a hash of their ids.

Defined cases: a document without any characters gets the share of good
documents in the training sample as its score; rows with a null label are not
used for training; repeated labels count once each; without any label every
score is 0.5; an empty table gives an empty result; added columns replace
columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.corpus import read_table, slices
from ratewise.llm.line_chain import fit, messages, sigmoid
from ratewise.llm.word_hash import hash_words, split_at

SAMPLE = 8000
THRESHOLD = 0.3
ROUNDS = 2
WORDS = split_at(" \t\n\v\f\r")
_BYTE = np.arange(256)
UPPER = (_BYTE >= 65) & (_BYTE < 91)
DIGIT = (_BYTE >= 48) & (_BYTE < 58)
MARK = (_BYTE > 32) & (_BYTE < 127) & ~DIGIT & ~UPPER & ~((_BYTE >= 97) & (_BYTE < 123)) & ~np.isin(_BYTE, [ord(c) for c in ".,'-"])
FEATURES = 9


@dataclass
class Lines:
    """Features, byte lengths and number of lines of a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


def line_features(column: pa.Array) -> Lines:
    """Surface features of every line: shares of capitals, digits and marks, word lengths, repetition."""
    words = hash_words(column, WORDS)
    ends = np.flatnonzero(words.data == 10)  # every text ends with a line feed here
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    lengths = ends - starts
    sizes = np.diff(np.searchsorted(ends, words.offsets))
    line = np.searchsorted(ends, words.starts)
    n_words = np.bincount(line, minlength=len(ends))

    def share(kind: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(kind[words.data])
        return np.bincount(np.searchsorted(ends, places), minlength=len(ends)) / np.maximum(lengths, 1)

    def of_words(flag: np.ndarray) -> np.ndarray:
        return np.bincount(line, weights=flag, minlength=len(ends)) / np.maximum(n_words, 1)

    same_line = line[1:] == line[:-1] if len(line) else np.zeros(0, dtype=bool)
    again = np.zeros(len(line))
    again[1:] = same_line & (words.hashes[1:] == words.hashes[:-1])
    size = words.ends - words.starts
    own = np.stack([
        np.ones(len(ends)), share(UPPER), share(DIGIT), 5 * share(MARK), of_words(again), of_words(size <= 3),
        of_words(np.minimum(size, 20) / 10), np.log1p(n_words) / 5, lengths == 0], axis=1)
    return Lines(own, lengths, sizes)


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, 0 at the ends of a document."""
    own = lines.features
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    last = np.cumsum(lines.sizes)[lines.sizes > 0]
    before[(last - lines.sizes[lines.sizes > 0])] = 0
    after[last - 1] = 0
    return np.concatenate([own, before, after], axis=1)


@dataclass
class QualityModel:
    weights: np.ndarray
    turns: np.ndarray
    slope: float
    shift: float
    prior: float

    def line_quality(self, lines: Lines) -> np.ndarray:
        """Probability that each line is good."""
        forward, backward = messages(with_neighbours(lines) @ self.weights, lines.sizes, self.turns)
        return sigmoid(forward + backward)

    def good_share(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean of each document's line probabilities; not a number without characters."""
        document = np.repeat(np.arange(len(lines.sizes)), lines.sizes)
        total = np.bincount(document, weights=lines.lengths, minlength=len(lines.sizes))
        good = np.bincount(document, weights=lines.lengths * self.line_quality(lines), minlength=len(lines.sizes))
        return np.where(total > 0, good / np.maximum(total, 1), np.nan)

    def score(self, lines: Lines) -> np.ndarray:
        share = self.good_share(lines)
        return np.where(np.isnan(share), self.prior, sigmoid(self.slope * np.nan_to_num(share) + self.shift))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton steps, with a small penalty."""
    x = np.stack([x, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(25):
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def train(lines: Lines, labels: np.ndarray) -> QualityModel:
    """Fit the line model and the document curve to labelled documents."""
    if not len(labels):
        return QualityModel(np.zeros(3 * FEATURES), np.zeros((2, 2)), 0.0, 0.0, 0.5)
    x = with_neighbours(lines)
    by_document = np.repeat(labels.astype(np.float64), lines.sizes)
    y = by_document
    for turn in range(ROUNDS):
        model = QualityModel(*fit(x, y, lines.sizes), 0.0, 0.0, float(labels.mean()))
        if turn < ROUNDS - 1:
            y = np.maximum(by_document, (model.line_quality(lines) > 0.5).astype(np.float64))
    share = model.good_share(lines)
    known = ~np.isnan(share)
    model.slope, model.shift = _logistic(share[known], labels[known].astype(np.float64))
    return model


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text",
             label: str = "quality") -> QualityModel:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their keys."""
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key", "_label").limit(sample)
    schema = pa.schema([("key", pa.string()), ("label", pa.int32()), ("features", pa.binary()), ("lengths", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = line_features(batch.column(1))
            cuts = np.concatenate([[0], np.cumsum(lines.sizes)])
            rows = [{"key": str(k), "label": y, "features": lines.features[a:b].astype(np.float32).tobytes(), "lengths": lines.lengths[a:b].astype(np.int64).tobytes()}
                    for k, y, a, b in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), cuts, cuts[1:])]
            yield pa.RecordBatch.from_pylist(rows, schema)

    # The sample has at most ``sample`` rows.
    known = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    rows = known.mapInArrow(run, "key string, label int, features binary, lengths binary").toPandas().sort_values(["key", "label"])
    lengths = [np.frombuffer(b, dtype=np.int64) for b in rows["lengths"]]
    features = np.frombuffer(b"".join(rows["features"]), dtype=np.float32).reshape(-1, FEATURES).astype(np.float64)
    sizes = np.array([len(x) for x in lengths], dtype=np.int64)
    return train(Lines(features, np.concatenate([np.zeros(0, np.int64), *lengths]), sizes), rows["label"].to_numpy(dtype=np.int64))


def add_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each document is good."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(line_features(texts[part])) for part in slices(texts))]), pa.float64())

    return docs.withColumn(name, score(F.col(text)))


def held_out(key: str = "doc_id"):
    """A fifth of the documents, by a checksum of their key, whose labels are never trained on."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = add_quality(docs, train_on(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
