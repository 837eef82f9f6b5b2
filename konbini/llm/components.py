"""Connected components of an undirected link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.lineage import settled


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``.

    ``component`` is the smallest node reachable. Links may repeat, point
    either way or join a node to itself; rows with a null end are ignored.

    Every node hooks onto the neighbour that comes first in an order by hash,
    or stays if it does itself, and the links are redrawn between the hooks until
    none is left. In that order ids that rise along a chain are no different from
    others, so each pass leaves about half of a chain at most, and the passes grow
    with the logarithm of the longest one. A node with very many links is only ever
    aggregated or joined, never gathered. All joins shuffle both sides: tables that
    Spark would broadcast, as their files are small, add up in the driver's memory
    over the passes.
    """
    links = settled(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct())
    labels = settled(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("hook", F.col("node")))
    links = links.where("a <> b")
    while not links.isEmpty():
        both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(_ranked("a"), F.min(_ranked("b")))
        hooks = settled(both_ways.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.col("first.id").alias("hook")))
        a_hooks = hooks.select(F.col("node").alias("a"), F.col("hook").alias("a_hook"))
        b_hooks = hooks.select(F.col("node").alias("b"), F.col("hook").alias("b_hook"))
        links = settled(
            links.join(a_hooks.hint("merge"), "a")
            .join(b_hooks.hint("merge"), "b")
            .where("a_hook <> b_hook")
            .select(F.least("a_hook", "b_hook").alias("a"), F.greatest("a_hook", "b_hook").alias("b"))
            .distinct()
        )
        moved = hooks.select(F.col("node").alias("hook"), F.col("hook").alias("next"))
        labels = settled(labels.join(moved.hint("merge"), "hook", "left").select("node", F.coalesce("next", "hook").alias("hook")))
    smallest = labels.groupBy("hook").agg(F.min("node").alias("component"))
    return settled(labels.join(smallest.hint("merge"), "hook").select("node", "component"))
