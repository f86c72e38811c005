"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The model is trained by follow-the-regularised-leader with per-coordinate
rates. Its L1 penalty leaves few weights, which are sent to the executors
whole and score every document there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetry.llm.common import WORD_BYTES, chunks_of, column, hash_words, mix_bits, ship_package, utf8, with_text_columns

#: Weights are kept for 2 ** HASH_BITS features.
HASH_BITS = 20
#: Words also count by their first bytes, since endings vary.
STEMS = (4, 6, 8)
#: Most labelled documents that a model is trained on.
TRAINING_ROWS = 24_000
EPOCHS = 1


def text_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of each word, stem, word pair and pair with one word between."""
    owner, hashes = hash_words(texts, WORD_BYTES, STEMS)
    owners = [owner] * len(hashes)
    features = [h + np.uint64(i) for i, h in enumerate(hashes)]
    words = hashes[0]
    for apart in (1, 2):
        same = owner[apart:] == owner[:-apart]
        features.append((words[:-apart] * np.uint64(3) + words[apart:] * np.uint64(5) + np.uint64(apart))[same])
        owners.append(owner[apart:][same])
    return np.concatenate(owners), (mix_bits(np.concatenate(features)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal logistic regression on sets of present features."""

    def __init__(self, rate: float = 0.2, smoothing: float = 1.0, l1: float = 3.0, l2: float = 1.0):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.z = np.zeros((1 << HASH_BITS) + 1)  # the last place is the bias, which has no penalty
        self.n = np.zeros((1 << HASH_BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.where(at == len(self.z) - 1, 0.0, self.l1)
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.z) - 1)
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.rate * w
        self.n[at] += error * error


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that are not zero, by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability for each text, from the features it has, each once."""
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[self.features] = self.weights
        sums = np.full(len(texts), self.bias)
        for first, last in chunks_of(texts):
            owner, feature = text_features(texts[first:last])
            used = np.flatnonzero(table[feature])
            once = np.unique(owner[used] << HASH_BITS | feature[used])
            np.add.at(sums, first + (once >> HASH_BITS), table[once & ((1 << HASH_BITS) - 1)])
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _lowest_rows(rows: DataFrame, wanted: int) -> DataFrame:
    """Rows up to a ``place`` that leaves at least ``wanted`` of them, and few more where places are spread evenly."""
    share = 1.25 * wanted / max(1, rows.count())
    while share < 1:
        below = rows.where(F.col("place") < int(share * 2**64) - 2**63)
        if below.count() >= wanted:
            return below
        share *= 2
    return rows


def train_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = TRAINING_ROWS, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit a model on labelled texts (1: toxic, 0: not; rows without a label are left out).

    At most ``max_rows`` rows are used, those whose texts hash lowest; one task
    learns from them in that order. Without any row every score is 0.5.
    """
    ship_package()
    whole = utf8(column(text))
    rows = labelled.where(column(label).isin(0, 1))
    rows = rows.select(whole.alias("text"), column(label).cast("int").alias("label"), F.xxhash64(whole).alias("place"))

    def learn(batches):
        # Features take several times the room of their texts, so a single epoch keeps none of them.
        model, again, left = FollowTheLeader(), [], max_rows
        for batch in batches:
            texts, labels, copies = (batch.column(c).to_pylist() for c in ("text", "label", "copies"))
            for first, last in chunks_of(texts):
                if not left:
                    break
                owner, feature = text_features(texts[first:last])
                pairs = np.unique(owner << HASH_BITS | feature)
                split = np.searchsorted(pairs >> HASH_BITS, np.arange(1, last - first))
                own = np.split((pairs & ((1 << HASH_BITS) - 1)).astype(np.int32), split)
                for features, value, times in zip(own, labels[first:last], copies[first:last]):
                    times = min(times, left)
                    left -= times
                    for _ in range(times):
                        model.learn(features, value)
                    if epochs > 1:
                        again += [(features, value)] * times
        for _ in range(epochs - 1):
            for features, value in again:
                model.learn(features, value)
        weights = model.weights(np.arange(len(model.z)))
        used = np.flatnonzero(weights)
        import pyarrow as pa

        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])

    # Copies travel as one row, so that a very common text cannot crowd the task.
    lowest = _lowest_rows(rows, max_rows).groupBy("place", "label").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    made = lowest.coalesce(1).sortWithinPartitions("place", "label").mapInArrow(learn, "feature long, weight double").collect()
    bias = sum(r.weight for r in made if r.feature == 1 << HASH_BITS)
    made = [r for r in made if r.feature < 1 << HASH_BITS]
    return ToxicityModel(np.array([r.feature for r in made], np.int64), np.array([r.weight for r in made], np.float32), bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to the columns in ``keep`` (default: all).

    It replaces a column of that name. Missing texts are empty; an empty text
    has the score that the bias gives.
    """
    return with_text_columns(documents, text, [T.StructField("score", T.DoubleType())], lambda texts: [model.scores(texts)], keep=keep)
