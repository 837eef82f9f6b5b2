"""Basket suggestions: better than the most-sold products, and right on small inputs."""

from __future__ import annotations

import hashlib
from collections import Counter

from konbini.plans.suggestions import basket_suggestions, run_basket_suggestions
from konbini.sources import read_pos_lines


def test_suggestions_beat_the_most_sold_products(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    receipts = {}
    for receipt, item in read_pos_lines(spark, tables).select("receipt_id", "item_name").distinct().collect():
        receipts.setdefault(receipt, set()).add(item)
    found = run_basket_suggestions(spark, tables).collect()
    assert len(found) == len(receipts) == len({r["receipt_id"] for r in found})
    for receipt, held_out, suggestions in found:
        items = receipts[receipt]
        first = min(items, key=lambda item: hashlib.md5((receipt + item).encode()).hexdigest())
        assert held_out == (first if len(items) > 1 else None)
        if held_out is not None:
            items.remove(held_out)
        assert len(set(suggestions)) == 10 and not items & set(suggestions)
    sold = Counter(item for items in receipts.values() for item in items)
    ranked = [item for item, _ in sold.most_common()]
    hits = most_sold_hits = 0
    for receipt, held_out, suggestions in found:
        if held_out is not None:
            hits += held_out in suggestions
            left = (item for item in ranked if item not in receipts[receipt])
            most_sold_hits += held_out in [item for item, _ in zip(left, range(10))]
    assert hits > most_sold_hits


def test_products_bought_together_come_first(spark):
    # Made-up receipts: tea goes with cake, beer with crisps, and milk sells most.
    rows = [(f"t{i}", item) for i in range(60) for item in ("tea", "cake", "lemon")]
    rows += [(f"b{i}", item) for i in range(60) for item in ("beer", "crisps", "nuts")]
    rows += [(f"m{i}", "milk") for i in range(70)] + [("one", "tea"), ("one", "tea"), ("two", "beer")]
    lines = spark.createDataFrame(rows, "receipt_id string, item_name string")
    found = {r["receipt_id"]: r for r in basket_suggestions(lines, prior=5).collect()}
    assert set(found["one"]["suggestions"][:2]) == {"cake", "lemon"}
    assert set(found["two"]["suggestions"][:2]) == {"crisps", "nuts"}
    assert found["one"]["held_out"] is None and len(found["one"]["suggestions"]) == 6


def test_few_products(spark):
    lines = spark.createDataFrame([("1", "tea"), ("2", "tea")], "receipt_id string, item_name string")
    assert sorted(map(tuple, basket_suggestions(lines).collect())) == [("1", None, []), ("2", None, [])]
    assert basket_suggestions(lines.limit(0)).collect() == []
    pair = spark.createDataFrame([("1", "tea"), ("1", "milk")], "receipt_id string, item_name string")
    (row,) = basket_suggestions(pair).collect()
    assert row["suggestions"] == [row["held_out"]]
