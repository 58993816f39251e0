"""A toxicity classifier from weak supervision.

Many voters, lexicons and patterns, each say of a document whether they fire.  A
generative label model estimates how often each fires on toxic and on other
documents, and how far voters repeat each other, and so gives every document a
probability.  A linear classifier learns from these, and scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.quality_classifier import sample_labels
from matchday.llm.text_arrays import blocks, find_words, string_bytes

# Insults by theme; each theme is a voter.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb imbecile fool dimwit clown clowns",
    "worth": "worthless pathetic loser losers useless nobody failure",
    "filth": "scum trash garbage filth vermin disgusting",
    "contempt": "hate despise shut ugly freak coward liar",
}
ADDRESS = "you your youre"
BEGINNINGS = (4, 5, 6, 8, 64)     # bytes of a word that a learned lexicon looks at
VOTERS_PER_LENGTH = 6
MIN_DOCUMENTS, MIN_PURITY = 3, 0.9
SAMPLE_ROWS = 4000
MAX_FEATURES = 2000
THRESHOLD = 0.5


class Sample(NamedTuple):
    """Distinct (text, hashed word beginning) pairs of some texts."""

    texts: int
    text_of: np.ndarray
    hashes: np.ndarray

    def have(self, lexicon: np.ndarray) -> np.ndarray:
        """How many distinct entries of a lexicon each text has."""
        return np.bincount(self.text_of[np.isin(self.hashes, lexicon)], minlength=self.texts)


def beginnings(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash, text) of the words' beginnings, one length after the other."""
    data, starts = string_bytes(column)
    for length in BEGINNINGS:
        words = find_words(data, starts, length)
        # Lengths are kept apart, so that a short word counts for each of them.
        yield words.hashes ^ np.uint64(length), words.text_of()


def read_sample(texts: list[str | None]) -> Sample:
    found = [np.stack([np.full(len(kinds), i, np.uint64), kinds]) for i, text in enumerate(texts)
             for kinds in [np.unique(np.concatenate([h for h, _ in beginnings(pa.array([text], pa.string()))]))]]
    pairs = np.concatenate(found, 1) if found else np.zeros((2, 0), np.uint64)
    return Sample(len(texts), pairs[0].astype(np.int64), pairs[1])


def _lexicon(words: str) -> np.ndarray:
    *_, (hashes, _) = beginnings(pa.array([words]))
    return hashes


def learned_lexicons(sample: Sample, toxic: np.ndarray) -> list[np.ndarray]:
    """Beginnings that occur almost only in documents labelled toxic, dealt to voters by hash."""
    kinds, which, count = np.unique(sample.hashes, return_inverse=True, return_counts=True)
    bad = np.bincount(which, toxic[sample.text_of], len(kinds))
    telling = kinds[(bad >= MIN_DOCUMENTS) & (bad >= MIN_PURITY * count)]
    voters = len(BEGINNINGS) * VOTERS_PER_LENGTH
    return [telling[telling % np.uint64(voters) == v] for v in range(voters)]


def votes(sample: Sample, learned: list[np.ndarray]) -> np.ndarray:
    """One row a text, one column a voter."""
    themes = [sample.have(_lexicon(words)) for words in LEXICONS.values()]
    own = [sample.have(lexicon) for lexicon in learned]
    insults, told = sum(themes), sum(own)
    addressed = sample.have(_lexicon(ADDRESS)) > 0
    patterns = [insults >= 2, (insults > 0) & addressed, (sum(t > 0 for t in themes) >= 2), told >= 3]
    return np.stack([*(t > 0 for t in themes), *(o > 0 for o in own), *patterns], 1).astype(float)


def label_model(fired: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """The probability that each document is toxic, from its votes alone.

    Expectation maximisation finds each voter's rate of firing on both classes.
    What voters share beyond the class counts once: a voter's weight falls with
    its correlation to the others within the classes.
    """
    toxic = np.where(fired.any(1), 0.9, prior / 10)
    weight = np.ones(fired.shape[1])
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 1e-3, 0.5)
        rates = [(c @ fired + 0.1) / (c.sum() + 1) for c in (toxic, 1 - toxic)]
        rest = fired - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        scale = np.sqrt((rest ** 2).mean(0)) + 1e-9
        weight = 1 / (1 + np.clip((rest.T @ rest) / len(fired) / np.outer(scale, scale) - np.eye(len(scale)), 0, 1).sum(1))
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = np.log(share / (1 - share)) + fired @ (weight * fires) + (1 - fired) @ (weight * silent)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


class Model(NamedTuple):
    features: np.ndarray    # sorted hashes of word beginnings
    weights: np.ndarray
    bias: float


def fit_linear(sample: Sample, target: np.ndarray, steps: int = 400, rate: float = 4.0) -> Model:
    """Logistic regression on which beginnings a text has, fitted to probabilities.

    The features are the beginnings that differ most between the classes.
    """
    kinds, which, count = np.unique(sample.hashes, return_inverse=True, return_counts=True)
    bad = np.bincount(which, target[sample.text_of], len(kinds))
    lift = np.where(count >= MIN_DOCUMENTS, (bad - count * target.mean()) / np.sqrt(count + 1.0), 0)
    features = np.sort(kinds[np.argsort(-lift, kind="stable")[:MAX_FEATURES]])
    place = np.searchsorted(features, sample.hashes)
    known = features[np.minimum(place, len(features) - 1)] == sample.hashes if len(features) else np.zeros(0, bool)
    has = np.zeros((sample.texts, len(features)), np.float32)
    has[sample.text_of[known], place[known]] = 1
    weights, bias = np.zeros(len(features), np.float32), -2.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(has @ weights + bias, -30, 30))) - target).astype(np.float32)
        weights -= rate * (has.T @ error / len(error) * 10 + 1e-4 * weights)
        bias -= rate * float(error.mean())
    return Model(features, weights, bias)


def fit(texts: list[str | None], labels: np.ndarray) -> Model:
    """Learn from texts labelled 0 and 1; without any the model gives everything the same low score."""
    if not len(texts):
        return Model(np.zeros(0, np.uint64), np.zeros(0, np.float32), -2.0)
    sample = read_sample(texts)
    # The annotator is one more voter, whose errors the label model can outvote.
    fired = np.column_stack([votes(sample, learned_lexicons(sample, labels.astype(float))), labels])
    return fit_linear(sample, label_model(fired, max(float(labels.mean()), 1e-3)))


def score(model: Model, column: pa.Array) -> np.ndarray:
    """The probability that each text is toxic.  Every feature of a text counts once."""
    odds = np.full(len(column), model.bias)
    if len(model.features):
        for hashes, text_of in beginnings(column):
            place = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
            hit = np.flatnonzero(model.features[place] == hashes)
            pairs = np.unique(text_of[hit] * len(model.features) + place[hit])
            odds += np.bincount(pairs // len(model.features), model.weights[pairs % len(model.features)], len(column))
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                  text: str = "text", rows: int = SAMPLE_ROWS) -> Model:
    """The model learned from a bounded sample of the labelled documents."""
    chosen = sample_labels(labels, label, key, rows)
    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
              .orderBy("key", "text", "label").limit(rows).collect())
    return fit([r.text for r in sample], np.array([r.label for r in sample], int))


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of each document, over its whole text.  Null and empty texts get the model's lowest evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(shared.value, batch.column(1)))],
                                             ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scored, f"key {docs.schema[key].dataType.simpleString()}, score double").toDF(key, "score")
