"""Text quality by gradient-boosted trees over document statistics.

The trees are grown from histograms of binned statistics and stored as flat
arrays in heap order, so that scoring a batch is a few numpy look-ups per
tree level for all its texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.labelled import labelled_sample

_LETTERS = [b for b in range(256) if b >= 0x80 or chr(b).isalpha()]
_GROUPS = (
    _LETTERS,
    list(range(ord("A"), ord("Z") + 1)),
    list(range(ord("0"), ord("9") + 1)),
    list(b" \t\n\r\v\f"),
    list(b".,;:?'\"()-"),
    list(b"!"),
    list(b"|"),
    list(b"#$%&*+/<=>@[\\]^_`{}~"),
)


def document_statistics(text: bytes | None) -> list[float]:
    """Lengths, shares of kinds of characters, and repetition of words and lines in a UTF-8 text."""
    data = text or b""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        sum(map(len, words)) / n_words,
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        n_words / n_lines,
        *(float(counts[group].sum()) / size for group in _GROUPS),
    ]


@dataclass(frozen=True)
class Trees:
    """``features`` and ``thresholds`` by tree and inner node in heap order, ``leaves`` by tree and leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        margin, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            margin += leaves[node - inner]
        return 1 / (1 + np.exp(-margin))


def grow_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    l2: float = 1.0,
    least_weight: float = 1.0,
) -> Trees:
    """Boosted trees for the log loss, each split chosen from histograms over ``bins`` quantiles."""
    n_features, inner = rows.shape[1], 2**depth - 1
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(rows), base)
    features = np.zeros((n_trees, inner), np.int64)
    thresholds, leaves = np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1))
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight, node = chance - labels, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for f in range(n_features):
                slot = (node - first) * bins + binned[f]
                g, h = (np.bincount(slot, x, width * bins).reshape(width, bins).cumsum(axis=1) for x in (slope, weight))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
                gain[(h < least_weight) | (h_all - h < least_weight)] = 0
                gain = gain[:, : len(cuts[f])]
                if not gain.size:
                    continue
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                for i in np.flatnonzero(top > best + 1e-9):
                    best[i], features[tree, first + i], thresholds[tree, first + i] = top[i], f, cuts[f][at[i]]
            value = rows[np.arange(len(rows)), features[tree, node]]
            node = 2 * node + 1 + (value > thresholds[tree, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        leaves[tree] = -rate * g / (h + l2)
        margin += leaves[tree, leaf]
    return Trees(base, features, thresholds, leaves)


def quality_model(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, max_rows: int = 20_000
):
    """A column function that gives the chance, 0 to 1, that a text has label 1 (good).

    It learns from the statistics of at most ``max_rows`` labelled ``docs``,
    those whose ids hash lowest. Null texts count as empty and null labels
    are left out. Without any example every text gets one half.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([document_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, id_column, text_column, label_column, max_rows)
    sample = sample.select(statistics("text").alias("row"), "label").toPandas()
    trees = None
    if len(sample):
        trees = grow_trees(np.stack(sample["row"].to_numpy()), sample["label"].to_numpy(np.float64))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        if shared.value is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(shared.value.scores(np.array([document_statistics(t.as_py()) for t in texts])), pa.float64())

    def column(text: Column) -> Column:
        return quality(F.encode(text, "UTF-8"))

    return column
