"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within a distance epsilon of
``sqrt(2 - 2c)``. Projected on a few leading principal axes they are only
closer. The join sorts the vectors by their cells in a grid of width epsilon
on these axes, cuts the sequence into blocks, and descends a tree of
intervals of blocks: a pair of intervals whose bounding boxes are more than
epsilon apart is skipped with everything below it. The block pairs that
remain are joined in Spark tasks, which descend further in the same way.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.components import connected_components
from konbini.llm.lineage import settled

_AXES, _FIT_ROWS = 6, 4096
_BLOCK_ROWS, _LEAF_ROWS, _FAN_OUT = 2048, 256, 8
_SLACK = 1e-9


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors) -> np.ndarray:
    """Vectors as rows of length one in double precision; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _axes(vectors: DataFrame) -> np.ndarray:
    """Leading principal axes of a bounded sample. They decide what can be skipped, never what is linked."""
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(_FIT_ROWS).toPandas()["vector"]
    rows = unit_rows(sample.tolist())
    return np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[2][:_AXES]


def _projected(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    width = min(rows.shape[1], axes.shape[1])
    return rows[:, :width] @ axes[:, :width].T


def _block_pairs(boxes: DataFrame, n_blocks: int, n_axes: int, epsilon: float) -> DataFrame:
    """``(a, b)``, ``a <= b``, for the blocks whose boxes are at most epsilon apart, by descent from the root."""
    depth = 0
    while _FAN_OUT**depth < n_blocks:
        depth += 1
    pairs = boxes.sparkSession.range(1).select(F.lit(0).alias("a"), F.lit(0).alias("b"))
    axes = range(n_axes)
    for level in reversed(range(depth)):
        node = F.floor(F.col("block") / _FAN_OUT**level).cast("int")
        lows = [F.min(f"low{i}").alias(f"low{i}") for i in axes]
        highs = [F.max(f"high{i}").alias(f"high{i}") for i in axes]
        nodes = boxes.groupBy(node.alias("node")).agg(*lows, *highs)
        parent = F.floor(F.col("node") / _FAN_OUT).cast("int")
        sides = [
            nodes.select(
                parent.alias(side),
                F.col("node").alias(f"{side}_node"),
                *[F.col(f"{end}{i}").alias(f"{side}_{end}{i}") for i in axes for end in ("low", "high")],
            )
            for side in ("a", "b")
        ]
        gaps = [
            F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"))
            for i in axes
        ]
        near = sum((gap * gap for gap in gaps), F.lit(0.0)) <= (epsilon + _SLACK) ** 2
        pairs = (
            pairs.join(sides[0], "a")
            .join(sides[1], "b")
            .where((F.col("a_node") <= F.col("b_node")) & near)
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
        )
    return pairs


class _BlockJoin:
    """Links between the rows of one block, or of two, found by descent over intervals of their sequences."""

    def __init__(self, rows: np.ndarray, places: np.ndarray, copies: np.ndarray, cosine: float):
        self.rows, self.places, self.copies, self.cosine = rows, places, copies, cosine
        self.epsilon = sqrt(max(0.0, 2 - 2 * cosine)) + _SLACK
        self.links, self.hub = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        if a[0] >= a[1] or b[0] >= b[1] or self._apart(a, b):
            return
        if max(a[1] - a[0], b[1] - b[0]) <= _LEAF_ROWS:
            self._compare(a, b)
        elif a == b:
            low, high = _halves(a)
            for pair in ((low, low), (low, high), (high, high)):
                self.join(*pair)
        elif a[1] - a[0] >= b[1] - b[0]:
            for half in _halves(a):
                self.join(half, b)
        else:
            for half in _halves(b):
                self.join(a, half)

    def _apart(self, a, b) -> bool:
        p, q = self.places[slice(*a)], self.places[slice(*b)]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        return float(gap @ gap) > self.epsilon**2

    def _compare(self, a, b) -> None:
        close = self.rows[slice(*a)] @ self.rows[slice(*b)].T >= self.cosine
        if a == b:
            np.fill_diagonal(close, False)
        if not close.any():
            return
        self.links[slice(*a)] += close @ self.copies[slice(*b)]
        if a != b:
            self.links[slice(*b)] += self.copies[slice(*a)] @ close
        i, j = np.nonzero(close)
        self._connect(i + a[0], j + b[0])

    def _connect(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.hub[i], self.hub[j]), np.maximum(self.hub[i], self.hub[j])
            if (low == high).all():
                return
            np.minimum.at(self.hub, high, low)
            while (self.hub[self.hub] != self.hub).any():
                self.hub = self.hub[self.hub]


def _halves(interval: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (interval[0] + interval[1]) // 2
    return (interval[0], middle), (middle, interval[1])


def vector_links(vectors: DataFrame, id_column: str, vector_column: str, cosine: float = 0.95) -> DataFrame:
    """``(id, n_links, component)`` for every row of ``vectors``.

    Two rows link if their cosine, in double precision, is at least
    ``cosine`` (above 0). ``n_links`` counts the other rows linked directly
    and ``component`` is the smallest id reachable, the row's own included.
    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing. A shorter vector counts as filled up with zeros. Equal
    vectors are compared once, whatever their number; repeated rows come back
    repeated. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    different = settled(
        rows.where(_usable(F.col("vector"))).groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    different = settled(different.withColumn("node", F.monotonically_increasing_id()))
    count = different.count()
    if count == 0:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    epsilon, axes = sqrt(max(0.0, 2 - 2 * cosine)), _axes(different)

    @F.pandas_udf("array<double>")
    def places(column: pd.Series) -> pd.Series:
        return pd.Series(list(_projected(unit_rows(column.tolist()), axes)), dtype=object)

    cells = [F.floor(F.col("places")[i] / max(epsilon, _SLACK)) for i in range(len(axes))]
    n_blocks = ceil(count / _BLOCK_ROWS)
    sequence = settled(
        different.withColumn("places", places("vector"))
        .repartitionByRange(n_blocks, *cells, F.col("places")[0], "node")
        .withColumn("block", F.spark_partition_id())
    )
    ends = [
        f(F.col("places")[i]).alias(f"{name}{i}") for i in range(len(axes)) for f, name in ((F.min, "low"), (F.max, "high"))
    ]
    boxes = settled(sequence.groupBy("block").agg(*ends))
    last_block = boxes.agg(F.max("block")).first()[0]
    pairs = settled(_block_pairs(boxes, last_block + 1, len(axes), epsilon))

    def join_blocks(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first = (group["block"] == key[0]).to_numpy()
        place = np.stack(group["places"].to_numpy())
        order = np.lexsort((*np.floor(place / max(epsilon, _SLACK)).T[::-1], ~first))
        join = _BlockJoin(
            unit_rows(group["vector"].tolist())[order], place[order], group["copies"].to_numpy()[order], cosine
        )
        size, total = int(first.sum()), len(group)
        join.join((0, size), (0, size) if key[0] == key[1] else (size, total))
        nodes = group["node"].to_numpy()[order]
        found = join.links > 0
        return pd.DataFrame({"node": nodes[found], "hub": nodes[join.hub[found]], "links": join.links[found]})

    members = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")).join(
        sequence.drop("first_id"), "block"
    )
    found = settled(members.groupBy("a", "b").applyInPandas(join_blocks, "node bigint, hub bigint, links bigint"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    linked = (
        different.select("node", "vector", "first_id", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    linked = settled(linked)
    smallest = settled(linked.groupBy("component").agg(F.min("first_id").alias("smallest")))
    named = settled(
        linked.join(smallest, "component").select(
            "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("smallest").alias("component")
        )
    )
    return rows.join(named, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
