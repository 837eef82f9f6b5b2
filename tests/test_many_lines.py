"""Work over many lines: what is grouped, shuffled and kept in memory stays narrow."""

import re

from pyspark.sql import functions as F

from konbini.plans import analytics, registers, totals
from konbini.schema import POS_COLUMNS


def _lines(spark, rows):
    """Lines with the values given in ``rows``; other text is ``x``, other numbers are 1."""
    plain = {name: "x" if kind == "string" else 1 for name, kind in POS_COLUMNS}
    schema = ", ".join(f"{name} {kind}" for name, kind in POS_COLUMNS)
    return spark.createDataFrame([tuple((plain | row).values()) for row in rows], schema)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffle_keys(df):
    return " ".join(re.findall(r"hashpartitioning\(([^)]*)\)", _plan(df)))


def test_lines_meet_only_heads_with_an_unusual_store(spark):
    n = 20_000
    heads = spark.range(n).select(
        F.format_string("r%d", "id").alias("receipt_id"), F.when(F.col("id") == 3, "other").otherwise("usual").alias("store_code"), F.lit(1).cast("long").alias("line_count"), F.lit(1).cast("long").alias("amount")
    )
    lines = _lines(spark, [{"receipt_id": f"r{i}"} for i in (1, 2, 3, n + 1)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        found = registers.store_conformed_lines(lines, heads)
        assert sorted((r["receipt_id"], r["store_code"]) for r in found.collect()) == [("r1", "usual"), ("r2", "usual"), (f"r{n + 1}", "usual"), ("r3", "other")]
        assert "SortMergeJoin" not in _plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_lines_are_found_by_a_short_key(spark):
    rows = [{"maker": "ab", "item_name": "c"}, {"maker": "b", "item_name": "ca"}, {"buyer_sex": None}, {"buyer_sex": ""}, {"buyer_sex": None}]
    rows += [{"buyer_sex": None, "buyer_age": "y"}, {"buyer_sex": "y", "buyer_age": None}]
    found = analytics.duplicate_lines_by_location(_lines(spark, rows))
    assert [tuple(r) for r in found.collect()] == [("x", 7, 6, 1)]
    assert "item_name" not in _shuffle_keys(found)


def test_the_cube_multiplies_sums_and_not_receipts(spark):
    values = [(r, p, m, c) for r in "abcd" for p in "xyz" for m in "12" for c in "uvw" if hash((ord(r), ord(p), ord(m), ord(c))) % 3]
    lines = _lines(spark, [{"receipt_id": r, "location": p, "sale_month": m, "category_name": c} for r, p, m, c in values])
    cube = totals.sales_cube(lines)
    want = {}
    for r, p, m, c in values:
        for level in range(8):
            key = tuple(v if level >> i & 1 else None for i, v in enumerate((p, f"x{m}", c)))
            want.setdefault(key, set()).add(r)
    found = cube.collect()
    assert {tuple(r[:3]): r["receipts"] for r in found} == {key: len(ids) for key, ids in want.items()} and len(found) == len(want)
    assert not any("receipt_id" in line for line in _plan(cube).splitlines() if "Expand" in line)


def test_receipts_are_reconciled_by_a_short_key(spark):
    rows = [{"receipt_id": "a", "line_total": 5}] * 2 + [{"receipt_id": "a", "line_total": 7}, {"receipt_id": "b"}]
    heads = spark.createDataFrame([("a", "s", 2, 12), ("b", "s", 1, 1)], "receipt_id string, store_code string, line_count long, amount long")
    found = registers.receipt_reconciliation(_lines(spark, rows), heads)
    assert [tuple(r) for r in found.collect()] == [("a", "line_count", 3, 1, 2, 17, 12)]
    assert "item_name" not in _shuffle_keys(found)


def test_receipts_are_checked_without_sorting_lines(spark):
    rows = [{"receipt_id": "a", "buyer_sex": None}, {"receipt_id": "a", "sale_hour": "9"}, {"receipt_id": "b", "buyer_age": None}, {"receipt_id": "b", "buyer_age": None}]
    found = analytics.receipt_consistency_check(_lines(spark, rows))
    assert [tuple(r) for r in found.collect()] == [("a", 2, ["sale_hour", "buyer_sex"])]
    assert "Sort" not in _plan(found)
