"""Market-basket mining: product pairs, frequent itemsets, association rules.

A receipt is the set of distinct product names on its lines. The set is
built by first reducing the lines to distinct (receipt, product) rows, so a
receipt contributes at most one row per product of the catalogue however
many lines it has, and a repeated or hot receipt cannot blow up a group.

Frequent itemsets are counted by size: only sets whose every smaller subset is
frequent are counted, each task counts them over its own receipts, and the
counts are added up. Rules follow from the counts of the itemsets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.sources import fresh_folder, read_pos_lines, save_table

if TYPE_CHECKING:
    import pyarrow as pa

# Products times receipts that a task marks at once, one byte each.
MARKS = 1 << 25


def baskets(lines: DataFrame) -> DataFrame:
    """One row per receipt with the array of its distinct product names.

    ``collect_set`` de-duplicates map-side, so each partial set holds at
    most the distinct products of the receipt (a catalogue-bounded list)
    and a single shuffle by receipt builds the baskets.
    """
    return lines.groupBy("receipt_id").agg(F.collect_set("item_name").alias("items"))


def item_pair_receipts(lines: DataFrame) -> DataFrame:
    """For each unordered pair of different products bought on one receipt,
    the number of receipts holding both (item_a before item_b in byte order).

    The pairs come from each receipt's set of products, so the lines are
    shuffled by receipt once. The catalogue bounds the pairs of a receipt,
    and their counts are combined map-side before the shuffle by pair.
    """
    first = baskets(lines).select("items", F.explode("items").alias("item_a"))
    pairs = first.select("item_a", F.explode(F.filter("items", lambda item: item > F.col("item_a"))).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("receipts"))


def _candidates(frequent: Iterable[tuple[int, ...]]) -> dict[tuple[int, ...], list[int]]:
    """The sets one product larger whose every subset is frequent, as the last
    products by the products before them. Sets are ascending tuples."""
    known = set(frequent)
    last: dict[tuple[int, ...], list[int]] = defaultdict(list)
    for items in sorted(known):
        last[items[:-1]].append(items[-1])
    found = {}
    for start, ends in last.items():
        for i, end in enumerate(ends):
            prefix = (*start, end)
            longer = [x for x in ends[i + 1 :] if all((*prefix[:j], *prefix[j + 1 :], x) in known for j in range(len(start)))]
            if longer:
                found[prefix] = longer
    return found


def candidate_counts(kept: DataFrame, names: list[str], candidates: dict[tuple[int, ...], list[int]]) -> DataFrame:
    """The receipts of each candidate set in each task, as (candidate, receipts),
    by the set's position. Products are given by their position in ``names``.

    A task marks in one bit vector per product which of its receipts hold it,
    and counts the common bits of each set, so only counts are left to shuffle.
    """
    groups = list(candidates.items())
    total = sum(len(ends) for _, ends in groups)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        known = pa.array(names, pa.string())
        counts = np.zeros(total, np.int64)
        step = max(64, MARKS // len(names))
        for items in (batch.column(0).slice(first, step) for batch in batches for first in range(0, batch.num_rows, step)):
            codes = pc.index_in(pc.list_flatten(items).cast(pa.string()), value_set=known)
            rows = pc.list_parent_indices(items).filter(codes.is_valid()).to_numpy(zero_copy_only=False)
            held = np.zeros((len(names), -(-len(items) // 64) * 64), bool)
            held[codes.drop_null().to_numpy(zero_copy_only=False), rows] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            at = 0
            for prefix, ends in groups:
                common = np.bitwise_and.reduce(bits[list(prefix)], axis=0)
                counts[at : at + len(ends)] += np.bitwise_count(bits[ends] & common).sum(axis=1, dtype=np.int64)
                at += len(ends)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["candidate", "receipts"])

    return kept.select("items").mapInArrow(counted, "candidate bigint, receipts bigint")


def _frequent(kept: DataFrame, names: list[str], candidates: dict[tuple[int, ...], list[int]], least: int) -> dict:
    """The candidate sets on at least ``least`` receipts, with their receipts."""
    parts = candidate_counts(kept, names, candidates)
    sums = parts.groupBy("candidate").agg(F.sum("receipts").alias("receipts")).filter(F.col("receipts") >= least)
    sets = [(*prefix, end) for prefix, ends in candidates.items() for end in ends]
    return {sets[row["candidate"]]: row["receipts"] for row in sums.collect()}


def count_itemsets(baskets_df: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """Every product set on at least ``min_support`` of the baskets as
    (items, receipts), and the number of baskets.

    The baskets are written once to the shared work folder, because each set
    size reads them again. The driver holds the frequent sets, never baskets.
    """
    spark = baskets_df.sparkSession
    kept = save_table(baskets_df.select("items"), fresh_folder(spark, "baskets"))
    total = kept.count()
    least = math.ceil(min_support * total)
    single = kept.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("receipts"))
    products = sorted((row["item"], row["receipts"]) for row in single.filter(F.col("receipts") >= least).collect())
    names = [name for name, _ in products]
    level = {(code,): receipts for code, (_, receipts) in enumerate(products)}
    found = dict(level)
    while candidates := _candidates(level):
        level = _frequent(kept, names, candidates, least)
        found |= level
    rows = [([names[code] for code in items], receipts) for items, receipts in found.items()]
    return spark.createDataFrame(rows, "items array<string>, receipts bigint"), total


def frequent_itemsets(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set held by at least ``min_support`` of the receipts,
    as a byte-ordered array, with its receipt count."""
    return count_itemsets(baskets(lines), min_support)[0]


def association_rules(lines: DataFrame, min_support: float = 0.005, min_confidence: float = 0.1) -> DataFrame:
    """Rules 'antecedent set => consequent product' from frequent itemsets,
    with support, confidence and lift, keeping confidence >= ``min_confidence``."""
    sets, total = count_itemsets(baskets(lines), min_support)
    split = sets.filter(F.size("items") > 1).select("items", "receipts", F.explode("items").alias("consequent"))
    rules = split.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "receipts")
    before = sets.select(F.col("items").alias("antecedent"), F.col("receipts").alias("_before"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("receipts").alias("_alone"))
    confidence = F.col("receipts") / F.col("_before")
    return (
        rules.join(before, "antecedent")
        .join(alone, "consequent")
        .select(
            "antecedent",
            "consequent",
            (F.col("receipts") / F.lit(total)).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("_alone") / F.lit(total))).alias("lift"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def run_item_pair_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per product pair over the POS lines in ``tables_dir``."""
    return item_pair_receipts(read_pos_lines(spark, tables_dir))


def run_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent product sets over the POS lines in ``tables_dir``."""
    return frequent_itemsets(read_pos_lines(spark, tables_dir))


def run_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules over the POS lines in ``tables_dir``."""
    return association_rules(read_pos_lines(spark, tables_dir))
