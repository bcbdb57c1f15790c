"""Scores texts with a naive-Bayes support vector machine on word and shape n-grams.

A text's features are the n-grams it contains, hashed: single words, and runs of up
to three word shapes (letter case, marks at the word's end, and whether the word
repeats the one before).  Each feature is scaled by the log ratio of its frequency
in the two classes, and a linear model with hinge loss is fitted to these vectors by
dual coordinate descent.  The fit uses a sample of labelled rows of bounded size,
which is the only part that runs in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullpen.llm.storage import utf8
from bullpen.llm.words import NOT_SPACE, mix, word_hashes

BITS = 18
_KIND = np.zeros(256, np.uint8)  # of a byte: lower case or beyond ASCII, upper case, digit, other mark
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = 1
_KIND[97:123] = 0


@dataclass(frozen=True)
class QualityModel:
    """Per hashed n-gram: its scaled weight and squared ratio; bias, and the map from margins to probabilities."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        length = float(np.sqrt(self.squares[found].sum()))
        return self.bias + (float(self.weights[found].sum()) / length if length > 1e-9 else 0.0)

    def probability(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))


def features(text: bytes) -> np.ndarray:
    """Distinct hashed n-grams of a text."""
    words, starts, ends = word_hashes(text, NOT_SPACE)
    if not len(words):
        return np.zeros(0, np.int64)
    data = np.frombuffer(text, np.uint8)
    kinds = _KIND[data]
    first, second, last = kinds[starts], kinds[np.minimum(starts + 1, ends - 1)], kinds[ends - 1]
    before = kinds[np.maximum(ends - 2, starts)]
    repeats = np.append(False, words[1:] == words[:-1])
    shape = (((first * 4 + second) * 4 + before) * 4 + last).astype(np.uint64) * 2 + repeats
    runs, found = shape, [mix(words), mix(shape + np.uint64(1 << 20))]
    for n in (2, 3):
        if len(shape) < n:
            break
        runs = runs[:-1] * np.uint64(1 << 10) + shape[n - 1:]
        found.append(mix(runs + np.uint64(n << 40)))
    return np.unique(np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def descend(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 7,
) -> tuple[np.ndarray, float]:
    """Weights on ratio-scaled features and bias, by dual coordinate descent on the hinge loss.

    Each row's vector is scaled to length 1, so long texts weigh no more than short ones.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    values = [ratios[r] / max(1e-9, float(np.sqrt((ratios[r] ** 2).sum()))) for r in rows]
    sign = np.where(labels > 0, 1.0, -1.0)
    # The rarer class costs more, so that neither class is given up for the other.
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    upper = cost / (2 * np.maximum(share, 1e-9))[labels]
    alpha, order = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            margin = sign[i] * (float(weights[rows[i]] @ values[i]) + bias)
            square = 2.0 if len(rows[i]) else 1.0
            new = min(max(alpha[i] - (margin - 1) / square, 0.0), upper[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights, bias


def log_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log of how much more often each n-gram occurs in texts of class 1 than in those of class 0."""
    counts = np.ones((2, 1 << BITS))
    for row, label in zip(rows, labels, strict=True):
        counts[label, row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by Newton's method."""
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - labels) + 1e-3 * (at - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(at[0]), 1e-6), float(at[1])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """A model from labelled feature sets; every fifth one only sets the probabilities.

    With one class alone, every text gets that class's side of one half; with no rows, one half.
    """
    if len(set(labels.tolist())) < 2:
        side = 0.0 if not len(labels) else 5.0 * (2 * int(labels[0]) - 1)
        return QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), offset=side)
    aside = np.arange(len(rows)) % 5 == 4
    if len(set(labels[~aside].tolist())) < 2 or len(set(labels[aside].tolist())) < 2:
        aside[:] = False
    own = [row for row, a in zip(rows, aside, strict=True) if not a]
    ratios = log_ratios(own, labels[~aside])
    weights, bias = descend(own, labels[~aside], ratios)
    model = QualityModel(weights * ratios, ratios**2, bias)
    held = aside if aside.any() else ~aside
    margins = np.array([model.margin(row) for row, h in zip(rows, held, strict=True) if h])
    slope, offset = calibrate(margins, labels[held])
    return QualityModel(model.weights, model.squares, bias, slope, offset)


def _featurized(docs: DataFrame, columns: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(text) for text in utf8(batch["text"])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["label"], found], names=["label", "features"])

    return docs.mapInArrow(find, columns)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
    text_column: str = "text", sample_rows: int = 20_000,
) -> QualityModel:
    """Fit a model to the labelled documents, or to ``sample_rows`` of them where there are more.

    The sample is fixed by a hash of the ids.  Labels other than 0 and 1, and labels of
    documents that are not there, play no part; a NULL text is empty.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    # The chosen ids are no more than sample_rows.
    sample = _featurized(texts.join(F.broadcast(chosen), "_id").select("_id", "label", "text"),
                         "label int, features array<int>").toArrow()
    rows = [np.asarray(row, np.int64) for row in sample["features"].to_pylist()]
    return fit(rows, sample["label"].to_numpy().astype(np.int64))


def score_quality(
    docs: DataFrame, model: QualityModel, score: str = "score", text_column: str = "text",
) -> DataFrame:
    """All rows and columns with ``score``: the probability that the text is of class 1.

    A NULL or empty text gets the score of a text without n-grams.
    """

    @F.pandas_udf("double")
    def probability(texts):
        return texts.fillna("").map(lambda text: model.probability(features(text.encode())))

    return docs.withColumn(score, probability(F.col(text_column).cast("string")))


def is_held_out(id_column: Column) -> Column:
    """Whether a document's label is kept out of training: a third of all, by a checksum of the id."""
    return F.crc32(id_column.cast("string").cast("binary")) % 3 == 1
