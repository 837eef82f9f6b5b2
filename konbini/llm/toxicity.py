"""Toxicity of a text by logistic regression on hashed word patterns.

The features are the distinct words, pairs of neighbours and pairs with one
word between them, each hashed to a number. FTRL-proximal learning gives
every feature its own learning rate, and its L1 penalty leaves most weights at
zero, so the model that goes to the executors is small.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.labelled import labelled_sample
from konbini.llm.words import normal_words

_BITS = 20


def pattern_numbers(text: bytes | None) -> np.ndarray:
    """The feature numbers of a UTF-8 text: words, neighbours, and pairs with a gap of one; repeats included."""
    words = np.fromiter(map(crc32, normal_words(text)), np.uint64)
    numbers = np.concatenate([
        words * np.uint64(0x9E3779B97F4A7C15),
        words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[1:] * np.uint64(0x165667B19E3779F9),
        words[:-2] * np.uint64(0xD6E8FEB86659FD93) + words[2:] * np.uint64(0xA0761D6478BD642F),
    ])
    return (numbers >> np.uint64(64 - _BITS)).astype(np.int32)


class FtrlLearner:
    """FTRL-proximal logistic regression over sets of feature numbers."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 20.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << _BITS), np.zeros(1 << _BITS)
        self.bias_z = self.bias_n = 0.0

    def weights(self, numbers=slice(None)) -> np.ndarray:
        z, rate = self.z[numbers], (self.beta + np.sqrt(self.n[numbers])) / self.alpha
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / (rate + self.l2))

    @property
    def bias(self) -> float:
        return -self.bias_z / ((self.beta + np.sqrt(self.bias_n)) / self.alpha)

    def learn(self, numbers: np.ndarray, label: int, importance: float = 1.0) -> None:
        weights, bias = self.weights(numbers), self.bias
        slope = (_chance(bias + weights.sum()) - label) * importance
        grown = self.n[numbers] + slope * slope
        self.z[numbers] += slope - (np.sqrt(grown) - np.sqrt(self.n[numbers])) / self.alpha * weights
        self.n[numbers] = grown
        grown = self.bias_n + slope * slope
        self.bias_z += slope - (np.sqrt(grown) - np.sqrt(self.bias_n)) / self.alpha * bias
        self.bias_n = grown


def _chance(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    max_rows: int = 12_000,
    steps: int = 36_000,
    toxic_importance: float = 9.0,
):
    """A column function that gives the chance, 0 to 1, that a text is toxic.

    It learns from the ``docs`` with a label in ``labels``, 1 for toxic and 0
    for clean; null labels are left out and null texts count as empty. Beyond
    ``max_rows`` labels it uses those whose ids hash lowest, so that learning
    takes a bounded time and one task. It goes over the examples until it has
    taken ``steps`` learning steps. A toxic example counts
    ``toxic_importance`` times as much as a clean one, since there are few of
    them. Without any example every text gets one half.
    """
    rows = labelled_sample(docs, labels, id_column, text_column, label_column, max_rows)

    def learned(batches):
        examples = [
            (np.unique(pattern_numbers(text)), label)
            for batch in batches
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())
        ]
        learner, order = FtrlLearner(), np.random.default_rng(0)
        for _ in range(-(-steps // max(1, len(examples)))):
            for i in order.permutation(len(examples)):
                numbers, label = examples[i]
                learner.learn(numbers, label, toxic_importance if label else 1.0)
        weights = learner.weights()
        used = np.flatnonzero(weights)
        numbers = np.append(used, -1)  # -1 stands for the bias
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int64()), pa.array(np.append(weights[used], learner.bias), pa.float64())],
            ["number", "weight"],
        )

    model = rows.coalesce(1).mapInArrow(learned, "number bigint, weight double").toPandas()
    numbers, values = model["number"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)
    bias = float(values[numbers == -1].sum())
    shared = docs.sparkSession.sparkContext.broadcast((numbers[numbers >= 0], values[numbers >= 0]))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        used, weights = shared.value
        table = np.zeros(1 << _BITS)
        table[used] = weights
        return pa.array([text_score(t.as_py(), table, bias) for t in texts], pa.float64())

    def column(text: Column) -> Column:
        return toxicity(F.encode(text, "UTF-8"))

    return column


def text_score(text: bytes | None, table: np.ndarray, bias: float) -> float:
    """The chance that a text is toxic, by a table of weights."""
    numbers = pattern_numbers(text)
    weights = table[numbers]
    found = np.unique(numbers[weights != 0])
    return float(_chance(bias + table[found].sum()))
