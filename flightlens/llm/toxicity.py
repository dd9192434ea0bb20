"""A toxicity score from character n-grams, weighted by naive Bayes log-count ratios.

Each text is the set of its hashed n-grams. The log ratio of an n-gram's frequency in
toxic and in other labelled texts scales its feature, and a logistic classifier is
fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.llm.arrays import lower_ascii, utf8
from flightlens.session import stage_table

BITS = 18
SIZES = (4, 6)
#: So many labelled rows are fitted at most.
FITTED_ROWS = 4_000


def grams(data: np.ndarray) -> np.ndarray:
    """Feature numbers of one text's n-grams of bytes, A-Z in lower case and with white space as spaces, repeats included."""
    text = np.concatenate([[32], lower_ascii(data), [32]]).astype(np.uint64)
    text[(text >= 9) & (text <= 13)] = 32
    found = []
    for size in SIZES:
        packed = np.zeros(max(0, len(text) - size + 1), np.uint64)
        for i in range(size):
            packed = packed << np.uint64(8) | text[i:i + len(packed)]
        found.append((packed + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int64)


def _rows(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = utf8(column)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield grams(data[a:b])


def informative(rows: Iterable[tuple[np.ndarray, int]]) -> np.ndarray:
    """Log-count ratio of every feature between toxic and other texts; zero for rare and for indifferent ones."""
    counts, texts = np.zeros((2, 1 << BITS)), np.zeros(2)
    for features, toxic in rows:
        counts[toxic, features] += 1
        texts[toxic] += 1
    ratio = np.log((counts[1] + 1) / (texts[1] + 2)) - np.log((counts[0] + 1) / (texts[0] + 2))
    ratio[(counts.sum(axis=0) < 3) | (np.abs(ratio) <= 0.7)] = 0
    return ratio


def fit(rows: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights of all features and an intercept, from each text's distinct features and its label."""
    y, n = toxic.astype(float), len(ratio)
    if not 0 < y.sum() < len(y):
        return np.zeros(n), -4.0 if not y.sum() else 4.0
    features = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    weight, bias, scale = np.zeros(n), float(np.log(y.mean() / (1 - y.mean()))), np.full(n, 1e-8)
    scale_bias = 1e-8
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(owner, (weight * ratio)[features], len(y)), -30, 30))) - y
        slope = np.bincount(features, error[owner], n) * ratio / len(y) + penalty * weight
        scale += slope ** 2
        scale_bias += error.mean() ** 2
        weight -= 0.05 * slope / np.sqrt(scale)
        bias -= 0.05 * error.mean() / np.sqrt(scale_bias)
    return weight * ratio, bias


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          fitted_rows: int = FITTED_ROWS) -> tuple[np.ndarray, float]:
    """Fits the classifier on ``fitted_rows`` labelled documents, or all if there are fewer.

    They are those with the least hash of their key, so the choice is fixed. Rows without a key or label are
    left out. If all labels are equal or there are none, every text gets the same score.
    """
    labels = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("label"))
    chosen = labels.orderBy(F.xxhash64(key), key, "label").limit(fitted_rows)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.unique(g).astype("<i4").tobytes() for g in _rows(batch.column(1))], pa.binary())],
                                             names=["label", "features"])

    found = docs.select(key, text).join(F.broadcast(chosen), key).select("label", text).mapInArrow(distinct, "label int, features binary")
    sample = stage_table(found, "labelled-features")

    def rows() -> Iterator[tuple[np.ndarray, int]]:
        """One partition after another, so that the driver never holds the features of all texts."""
        return ((np.frombuffer(r["features"], "<i4"), int(r["label"] > 0)) for r in sample.toLocalIterator())

    ratio = informative(rows())
    kept = [(features[ratio[features] != 0], toxic) for features, toxic in rows()]
    return fit([features for features, _ in kept], np.array([toxic for _, toxic in kept]), ratio)


def score(docs: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` (0 to 1) of every document; null texts score as empty ones."""
    weights, bias = model[0].astype(np.float32), model[1]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(weights), np.float32)
        for batch in batches:
            totals = []
            for features in _rows(batch.column(1)):
                seen[features] = 1
                totals.append(float(seen @ weights))
                seen[features] = 0
            scores = 1 / (1 + np.exp(-np.clip(bias + np.array(totals, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[key, "score"])

    return docs.select(key, text).mapInArrow(scored, StructType([docs.schema[key]]).add("score", "double"))
