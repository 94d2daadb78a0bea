"""Text quality classifier: a linear support vector machine on naive-Bayes features.

Features are indicators of hashed n-grams: single words, and pairs and triples
of word shapes (case, digits, symbols, repetition), which carry over to words
never seen before. Each indicator is scaled by its log-count ratio, the
logarithm of how much more often good texts hold it than bad ones. A linear
hinge-loss model is then fitted by dual coordinate descent, and a sigmoid
fitted on rows it has not seen turns margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barpanel.llm.columns import quoted, with_text_columns

FEATURES = 1 << 18
# Labelled rows that a model is fitted on, chosen by the hash of their id.
FIT_ROWS = 8_000
COST = 0.1
EPOCHS = 12

# A word's shape: its last marks, with A for capitals and 0 for digits; other letters are left out.
_SHAPE = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
_PLAIN = bytes(b for b in range(256) if 97 <= b <= 122 or b >= 128)
_REMEMBERED = 500_000
_HASH = xxhash.xxh3_64_intdigest


class Featurizer(dict):
    """By word: its feature in the low bits, the hash of its shape above them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        shape = _HASH(word.translate(_SHAPE, _PLAIN)[-4:])
        found = self[word] = shape >> 18 << 18 | _HASH(word) % FEATURES
        return found

    def features(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct features of a text; none without words."""
        words = text.split() if text else []
        if not words:
            return np.zeros(0, np.int32)
        table = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        shapes = table >> np.uint64(18)
        shapes[1:][table[1:] == table[:-1]] = 1  # the word before once more
        pairs = (shapes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ shapes[1:]
        triples = (pairs[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ shapes[2:]
        mixed = np.concatenate([pairs, triples]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - 18)
        return np.unique(np.concatenate([table & np.uint64(FEATURES - 1), mixed])).astype(np.int32)


@dataclass
class Model:
    """Weights per feature (ratios included), bias, and the sigmoid of the margin."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        """Probability that the text is good."""
        margin = self.bias + float(self.weights[features].sum()) / np.sqrt(max(1, len(features)))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Smoothed log of how the share of good texts with a feature compares with that of bad ones."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(rows, good.tolist(), strict=True):
        counts[int(label), features] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float, epochs: int):
    """Weights and bias that minimise half their squares plus ``cost`` times the hinge losses."""
    rng = np.random.default_rng(7)
    weights, bias = np.zeros(FEATURES), 0.0
    values = [ratios[f] / np.sqrt(max(1, len(f))) for f in rows]
    square = np.array([v @ v + 1 for v in values])
    sign, dual = np.where(good, 1.0, -1.0), np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            f, x, y = rows[i], values[i], sign[i]
            slack = 1 - y * (weights[f] @ x + bias)
            new = min(max(dual[i] + slack / square[i], 0.0), cost)
            if step := (new - dual[i]) * y:
                weights[f] += step * x
                bias += step
                dual[i] = new
    return weights, bias


def _fit_sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps."""
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    target, at = np.where(good, high, low), np.array([1.0, 0.0])
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * at)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = COST, epochs: int = EPOCHS) -> Model:
    """Fit on the features of labelled texts. With one label only, every text scores that label's share."""
    good = np.asarray(good, bool)
    if len(rows) < 10 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(rows)) % 5 == 0

    def weigh(use: np.ndarray):
        own = [rows[i] for i in np.flatnonzero(use)]
        ratios = log_count_ratios(own, good[use])
        weights, bias = fit_hinge(own, good[use], ratios, cost, epochs)
        return weights * ratios, bias

    weights, bias = weigh(~aside)
    margins = [bias + weights[rows[i]].sum() / np.sqrt(max(1, len(rows[i]))) for i in np.flatnonzero(aside)]
    slope, offset = _fit_sigmoid(np.array(margins), good[aside])
    weights, bias = weigh(np.ones(len(rows), bool))
    return Model(weights, bias, slope, offset)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    doc_id: str = "doc_id",
    fit_rows: int = FIT_ROWS,
) -> Model:
    """Fit the classifier on labelled documents.

    ``labels`` holds ids and 0/1 labels; rows with a null in either are
    ignored, and of contradicting labels for one id the smaller counts. At most
    ``fit_rows`` labels are used, those whose ids hash lowest, which is a fixed
    random choice; their features (about a kilobyte each) are fitted on the
    driver.
    """
    key = F.col(quoted(doc_id))
    usable = labels.select(key.alias("id"), F.col(quoted(label)).alias("y")).where("id IS NOT NULL AND y IN (0, 1)")
    chosen = usable.groupBy("id").agg(F.min("y").alias("y")).orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    own = docs.select(key.alias("id"), F.col(quoted(text)).alias("text")).join(F.broadcast(chosen), "id")

    def start():
        words = Featurizer()
        return lambda texts: [[words.features(t) for t in texts]]

    fields = [T.StructField("features", T.ArrayType(T.IntegerType()))]
    table = with_text_columns(own, "text", fields, start, ["id", "y"]).toArrow().sort_by("id")
    rows = [r.values.to_numpy() for r in table.column("features")]
    return fit(rows, table.column("y").to_numpy() == 1)


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good, to every row.

    Null and empty texts have no features and score the model's bias. Repeated
    rows score the same; an input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        words, fitted = Featurizer(), shared.value
        return lambda texts: [pa.array([fitted.score(words.features(t)) for t in texts], pa.float64())]

    return with_text_columns(docs, text, [T.StructField("score", T.DoubleType())], start, keep)
