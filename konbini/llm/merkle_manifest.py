"""A Merkle tree over the rows of a dataset, with a proof for each row.

Every row's digest is a leaf. The leaves of a group stand in order of their
ids; each ``fanout`` nodes in a row are hashed into their parent until one is
left, the group's subroot. The subroots, in order of their groups, are hashed
into the root of the dataset in the same way. A row's proof lists the siblings
on its way to the root, so whoever holds the root can check one row by itself.

A level is one aggregation: each parent's children are spread into one column
per slot. The columns together give the parent's digest, and without the
child's own column they are its siblings. The proofs are then passed down
from the top, each parent giving its own to its children. Digests are
lowercase hexadecimal SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from konbini.llm.lineage import settled

#: A proof from the bottom up: what stands before and after the own node in each parent.
PROOF_TYPE = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """The digest of a row: per value its UTF-8 byte count, a colon and the value, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; another leaf than the proven one gives another root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _placed(rows: DataFrame) -> DataFrame:
    """``rows(tree, key, digest, row)`` with their position in their tree and its size.

    Rows are sorted across partitions and numbered within each; a tree's
    rows in earlier partitions are then counted from one row per partition and tree.
    """
    order = ["tree", "key", "digest"]
    lined = settled(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("line", F.monotonically_increasing_id())
    )
    lined = lined.withColumn("part", F.shiftright("line", 33))
    pieces = lined.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    to_here = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pieces = pieces.select(
        "tree", "part", (to_here - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    return settled(
        lined.join(pieces, ["tree", "part"]).select("tree", "size", (F.col("line") + F.col("shift")).alias("pos"), "digest", "row")
    )


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The parents of each level from the bottom up, ``(tree, size, pos, slots, digest)``; a tree ends at size 1."""
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        largest = -(-largest // fanout)
        slot, parent = F.pmod("pos", F.lit(fanout)), F.floor(F.col("pos") / fanout)
        children = [F.max(F.when(slot == i, F.col("digest"))).alias(f"slot{i}") for i in range(fanout)]
        pivoted = nodes.where("size > 1").groupBy("tree", F.ceil(F.col("size") / fanout).alias("size"), parent.alias("pos")).agg(*children)
        slots = F.array(*[f"slot{i}" for i in range(fanout)])
        nodes = settled(pivoted.select("tree", "size", "pos", slots.alias("slots"), F.sha2(F.array_join(slots, ""), 256).alias("digest")))
        levels.append(nodes)
    return levels


def _with_proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the columns of ``tops``, one row per tree; its proof goes on from that of the node."""
    known = None
    for level in [*reversed(levels), nodes]:
        proven = level.where("size = 1").join(tops, "tree")
        if known is not None:
            proven = proven.unionByName(level.where("size > 1").join(known, ["tree", "pos"]))
        if level is nodes:
            return proven
        children = [
            F.struct(
                (F.col("pos") * fanout + i).alias("pos"),
                F.struct(
                    F.array_join(F.slice("slots", 1, i), "").alias("before"),
                    F.array_join(F.slice("slots", i + 2, fanout), "").alias("after"),
                ).alias("step"),
            )
            for i in range(fanout)
        ]
        carried = [c for c in tops.columns if c not in ("tree", "proof")]
        exploded = proven.select("tree", *carried, "proof", F.explode(F.array(*children)).alias("child"))
        known = settled(exploded.select("tree", "child.pos", *carried, F.concat(F.array("child.step"), "proof").alias("proof")))
    return nodes


def merkle_manifest(rows: DataFrame, group_column: str, id_column: str, leaf: Column, fanout: int = 2) -> DataFrame:
    """``(row, leaf, subroot, root, proof)`` for every row, ``row`` holding all its columns.

    ``leaf`` is the row's digest, such as ``row_digest`` gives. Groups and ids
    ascend with null first, text by its UTF-8 bytes; rows that repeat an id
    stand in order of their leaves. A last run of fewer than ``fanout`` nodes is
    hashed too, even one of a single node, but a group of one row has its leaf
    as subroot. No rows give no rows. ``row`` moves with the leaf, so pass only
    columns that are needed.
    """
    group = F.struct(F.col(group_column).alias("name"))
    leaves = _placed(rows.select(group.alias("tree"), F.col(id_column).alias("key"), leaf.alias("digest"), F.struct("*").alias("row")))
    levels = _levels(leaves, fanout)
    ends = [level.where("size = 1").select("tree", "digest") for level in [leaves, *levels]]
    subroots = ends[0]
    for end in ends[1:]:
        subroots = subroots.unionByName(end)
    subroots = _placed(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("row")))
    upper = _levels(subroots, fanout)
    root = (upper[-1] if upper else subroots).select("tree", F.col("digest").alias("root"), F.array().cast(PROOF_TYPE).alias("proof"))
    tops = settled(
        _with_proofs(subroots, upper, root, fanout).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    )
    return _with_proofs(leaves, levels, tops, fanout).select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")
