"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that
reach the targets, the mix takes those that differ least, in relative
entropy, from using every document once. They have the form ``exp(tilt *
size)``, limited to a greatest number of repeats: a source that must shrink
gives up its longest documents first, one that must grow repeats them first,
and most documents stay as they are. The tilt of each source solves a convex
problem, by Newton steps over sums that Spark takes across all documents.

The rates depend on source and size alone, so the steps run on the counts of
documents by source and size. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from konbini.llm.lineage import settled

_STEPS, _CLOSE = 40, 1e-4
_PART_ROWS = 500


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _share(part: Column, whole: Column) -> Column:
    """``part / whole``; 0 for a source or document without words."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """``sources(key, weight, source_size)`` with ``target``.

    The targets share the sum of all sizes by weight. None exceeds
    ``max_repeats`` times its source's size; what that cuts off goes to the
    others by weight. There is one row per source, so one task ranks them.
    """
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "key")
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_repeats
    # The level that target / weight takes if exactly the sources before this one are full.
    level = (total - full) / F.sum("weight").over(rest)
    fits = F.when(level * F.col("weight") <= F.col("source_size") * max_repeats, level)
    everywhere = Window.partitionBy()
    return (
        sources.withColumn("_fits", fits)
        .withColumn("_level", F.max("_fits").over(everywhere))
        .withColumn("target", F.least(F.col("_level") * F.col("weight"), F.col("source_size") * F.lit(float(max_repeats))))
        .drop("_fits", "_level")
    )


def _balanced(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """``targets`` with the ``tilt`` per mean document size that makes each source reach its target."""
    scaled = _share(F.col("size"), F.col("mean"))
    rate = F.least(F.exp(F.col("tilt") * scaled), F.lit(float(max_repeats)))
    moving = F.exp(F.col("tilt") * scaled) < max_repeats
    state = targets.withColumns({
        "mean": F.col("source_size") / F.col("docs"),
        "tilt": F.lit(0.0),
        "low": F.lit(None).cast("double"),
        # With this tilt a document of one word is repeated as often as allowed.
        "high": F.lit(log(max_repeats)) * F.col("source_size") / F.col("docs"),
    })
    for _ in range(_STEPS):
        sums = (
            sizes.join(state.select("key", "mean", "tilt"), "key")
            .groupBy("key")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("reached"),
                F.sum(F.when(moving, F.col("n") * F.col("size") * scaled * rate).otherwise(0.0)).alias("slope"),
            )
        )
        off = F.log(_share(F.col("reached"), F.col("target")))
        step = F.col("tilt") - F.col("off") * _share(F.col("reached"), F.col("slope"))
        inside = (F.col("slope") > 0) & (step < F.col("high")) & (F.col("low").isNull() | (step > F.col("low")))
        state = settled(
            state.join(sums, "key", "left")
            .withColumn("off", F.when((F.col("target") > 0) & (F.col("reached") > 0), off).otherwise(0.0))
            .withColumn("low", F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn(
                "tilt",
                F.when(F.abs("off") <= _CLOSE, F.col("tilt"))
                .when(inside, step)
                .otherwise((F.coalesce("low", F.col("high") - 1) + F.col("high")) / 2),
            )
            .withColumn("done", F.abs("off") <= _CLOSE)
            .drop("reached", "slope", "off")
        )
        if state.where("NOT done").isEmpty():
            break
        state = state.drop("done")
    return state.select("key", "mean", "tilt", "target")


def _whole_copies(sizes: DataFrame, rates: DataFrame, max_repeats: int) -> DataFrame:
    """``(key, size, n, copies)``: whole copies to take in all from the ``n`` documents of a source and size."""
    rate = F.least(F.exp(F.col("tilt") * _share(F.col("size"), F.col("mean"))), F.lit(float(max_repeats)))
    rate = F.when(F.col("target") > 0, rate).otherwise(F.lit(1.0))
    by_size = Window.partitionBy("key").orderBy("size")
    source = Window.partitionBy("key")
    # Rounding the running sum keeps the error of every stretch of sizes below one document.
    sums = sizes.join(rates, "key").withColumn("_sum", F.round(F.sum(F.col("n") * rate).over(by_size)).cast("bigint"))
    taken = F.col("_sum") - F.coalesce(F.lag("_sum").over(by_size), F.lit(0))
    out = sums.withColumn("copies", F.least(taken, F.col("n") * max_repeats))
    for _ in range(4):
        # The largest size that still fits into what is missing, or in excess, makes up for it.
        gap = F.round("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        room = F.when(F.col("_gap") > 0, F.col("n") * max_repeats - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("_gap")) & (room > 0)
        change = F.least(room, F.floor(_share(F.abs("_gap"), F.col("size")))) * F.signum("_gap")
        out = (
            out.withColumn("_gap", gap)
            .withColumn("_pick", F.max(F.when(fits, F.col("size"))).over(source))
            .withColumn(
                "copies",
                (F.col("copies") + F.when(F.col("size") == F.col("_pick"), change).otherwise(0)).cast("bigint"),
            )
        )
    return out.select("key", "size", "n", "copies")


def source_mix(
    docs: DataFrame,
    id_column: str,
    source_column: str,
    size: Column,
    weight: Column,
    max_repeats: int = 3,
) -> DataFrame:
    """How often to take each document so that the sources reach their target weights.

    Returns ``(id, size, source_size, target, copies)`` per row of ``docs``.
    ``size`` gives a document's size (a null counts as 0). ``weight`` is
    evaluated on one row per source, with the columns ``source`` and
    ``place`` (1, 2, ... by code point, null last), and must be positive.
    The sources share the sum of all sizes by weight, but none gets more than
    ``max_repeats`` times its size and no document more than that many
    copies. A null source is a source of its own. Equal documents are told
    apart by id, so reruns agree; rows that repeat an id may share their
    copies out either way. Documents of size 0 are taken once.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    rows = settled(
        docs.select(
            F.col(id_column).alias("id"), key.alias("key"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size")
        )
    )
    sizes = settled(rows.groupBy("key", "size").agg(F.count("*").alias("n")))
    sources = sizes.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    in_order = Window.orderBy(F.col("key") == "", "key")
    sources = (
        sources.withColumn("place", F.row_number().over(in_order))
        .withColumn("source", F.when(F.col("key") != "", F.expr("substr(key, 2)")))
        .withColumn("weight", weight.cast("double"))
    )
    targets = settled(source_targets(sources.select("key", "weight", "source_size", "docs"), max_repeats))
    rates = _balanced(sizes, targets, max_repeats)
    plan = settled(
        _whole_copies(sizes, rates, max_repeats)
        .join(targets.select("key", "source_size", "target"), "key")
        .withColumn("parts", F.ceil(F.col("n") / _PART_ROWS))
    )

    # Documents of equal source and size share their copies evenly; those that get one more are picked by
    # hash, within parts of bounded size.
    spot = F.xxhash64(F.col("id").cast("string"))
    dealt = settled(rows.join(plan, ["key", "size"]).withColumn("part", F.pmod(spot, F.col("parts"))))
    so_far = Window.partitionBy("key", "size").orderBy("part")
    more = F.col("copies") % F.col("n")
    parts = (
        dealt.groupBy("key", "size", "part")
        .agg(F.count("*").alias("m"), F.first(more).alias("more"), F.first("n").alias("n"))
        .withColumn("upto", F.sum("m").over(so_far))
        .withColumn(
            "extra",
            F.floor(F.col("more") * F.col("upto") / F.col("n"))
            - F.floor(F.col("more") * (F.col("upto") - F.col("m")) / F.col("n")),
        )
        .select("key", "size", "part", "extra")
    )
    turn = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(spot, "id"))
    return (
        dealt.join(settled(parts), ["key", "size", "part"])
        .withColumn("copies", F.floor(F.col("copies") / F.col("n")) + (turn <= F.col("extra")).cast("bigint"))
        .select("id", "size", "source_size", "target", "copies")
    )
