"""A quality classifier on learned subword embeddings.

Words, pairs of neighbouring words and runs of characters are hashed into
buckets.  Each bucket has a vector, a document is the average of its features'
vectors, and a softmax layer turns that into the classes' probabilities.  Vectors
and layer are learned together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.text_arrays import blocks, find_words, string_bytes

BUCKET_BITS = 17
DIMENSIONS = 8
RUN_LENGTHS = (3, 5)     # of characters, counted in UTF-8 bytes
EPOCHS = 6
LEARNING_RATE = 4.0
# Labelled documents that are read to fit the model; scoring reads all documents.
SAMPLE_ROWS = 3000
THRESHOLD = 0.3
SEED = 8

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def features(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features as (bucket, from): text i has buckets from[i] to from[i + 1]."""
    def buckets(codes: np.ndarray, kind: int) -> np.ndarray:
        return ((codes + np.uint64(kind)) * _SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    words = find_words(data, starts)
    yield buckets(words.hashes, 0), words.first
    # The difference of two neighbours; a word that repeats the last one gives 0 for every word.
    steps = np.diff(words.hashes, prepend=np.uint64(0))
    opening = words.first[words.first < len(steps)]
    steps[opening] = words.hashes[opening]
    yield buckets(steps, 1), words.first
    size = np.diff(starts)
    for length in RUN_LENGTHS:
        codes = np.zeros(max(0, len(data) - length + 1), np.uint64)
        for i in range(length):
            codes = (codes << np.uint64(8)) | data[i:i + len(codes)]
        # Runs stay within their text.
        inside = np.ones(len(codes), bool)
        for i in range(1, length):
            cut = starts[1:] - i
            inside[cut[(cut >= 0) & (cut < len(codes))]] = False
        yield buckets(codes[inside], length), np.concatenate([[0], np.cumsum(np.maximum(size - length + 1, 0))])


class Model(NamedTuple):
    vectors: np.ndarray
    layer: np.ndarray

    def weights(self) -> np.ndarray:
        """What each bucket adds to the log odds of class 1, before averaging."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = EPOCHS, rate: float = LEARNING_RATE,
        seed: int = SEED) -> Model:
    """Learn from labels 0 and 1; without any texts the model gives 0.5 to all."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    rows = []
    for text in texts:
        found = np.concatenate([b for b, _ in features(*string_bytes(pa.array([text], pa.string())))])
        bucket, count = np.unique(found, return_counts=True)
        rows.append((bucket, (count / max(1, len(found))).astype(np.float32)))
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            bucket, share = rows[i]
            own = vectors[bucket]
            mean = share @ own
            odds = mean @ layer
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            now = rate * (1 - step / steps)
            vectors[bucket] = own - np.outer(share, now * (layer @ error))
            layer -= now * np.outer(mean, error)
            step += 1
    return Model(vectors, layer)


def score(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """The probability of class 1 for each text; 0.5 for one without features."""
    data, starts = string_bytes(column)
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for bucket, first in features(data, starts):
        sums = np.concatenate([[0.0], np.cumsum(weights[bucket], dtype=np.float64)])
        total += np.diff(sums[first])
        count += np.diff(first)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1), -50, 50)))


def sample_labels(labels: DataFrame, label: str, key: str = "doc_id", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` labelled keys (key, label), the same ones in each run; other labels than 0 and 1 are left out."""
    return (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
            .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("key"), "key", "label").limit(rows))


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                  text: str = "text", rows: int = SAMPLE_ROWS) -> Model:
    """The model learned from a bounded sample of the labelled documents."""
    chosen = sample_labels(labels, label, key, rows)
    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
              .orderBy("key", "text", "label").limit(rows).collect())
    return fit([r.text for r in sample], np.array([r.label for r in sample], int))


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning, one in five by a checksum of its key."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): how likely each document is of class 1.  Null is an empty text; that scores 0.5."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(weights.value, batch.column(1)))],
                                             ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scored, f"key {docs.schema[key].dataType.simpleString()}, score double").toDF(key, "score")


def keep_good(docs: DataFrame, model: Model, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns; repeated rows are judged alike."""
    weights, at = docs.sparkSession.sparkContext.broadcast(model.weights()), docs.columns.index(text)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, at):
            yield batch.filter(pa.array(score(weights.value, batch.column(at)) >= threshold))

    return docs.mapInArrow(good, docs.schema)
