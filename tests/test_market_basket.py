"""Itemsets and rules against a brute-force Apriori over the same receipts."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from konbini.plans import market_basket, result_sql
from tests.helpers import assert_same_rows, duckdb_rows


def _receipt_sets(tables: str) -> list[frozenset]:
    rows = duckdb_rows(tables, "SELECT list(DISTINCT item_name) FROM pos_lines GROUP BY receipt_id")
    return [frozenset(r[0]) for r in rows]


def _apriori(sets: list[frozenset], min_count: float) -> dict[frozenset, int]:
    counts: dict[frozenset, int] = {}
    level = {}
    for s in sets:
        for item in s:
            level[frozenset([item])] = level.get(frozenset([item]), 0) + 1
    level = {k: v for k, v in level.items() if v >= min_count}
    size = 1
    while level:
        counts.update(level)
        size += 1
        items = sorted({i for k in level for i in k})
        candidates = {frozenset(c) for k in level for i in items if i not in k for c in [k | {i}]}
        candidates = {c for c in candidates if all(frozenset(sub) in level for sub in combinations(c, size - 1))}
        level = {}
        for c in candidates:
            n = sum(1 for s in sets if c <= s)
            if n >= min_count:
                level[c] = n
    return counts


def _utf8_sorted(items) -> list[str]:
    return sorted(items, key=lambda s: s.encode("utf-8"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_pairs_match_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same_rows(market_basket.run_item_pair_receipts(spark, tables), tables, result_sql("item_pair_receipts"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_itemsets_and_rules_brute_force(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    sets = _receipt_sets(tables)
    n = len(sets)
    want = _apriori(sets, 0.005 * n)
    got = {tuple(r.items): r.receipts for r in market_basket.run_frequent_itemsets(spark, tables).collect()}
    assert got == {tuple(_utf8_sorted(k)): v for k, v in want.items()}
    assert any(len(k) >= 2 for k in got)

    want_rules = {}
    for itemset, count in want.items():
        if len(itemset) < 2:
            continue
        for y in itemset:
            rest = itemset - {y}
            confidence = count / want[rest]
            if confidence >= 0.1:
                lift = confidence * n / want[frozenset([y])]
                want_rules[(tuple(_utf8_sorted(rest)), y)] = (count / n, confidence, lift)
    rows = market_basket.run_association_rules(spark, tables).collect()
    got_rules = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in rows}
    assert set(got_rules) == set(want_rules)
    for key, values in want_rules.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got_rules[key], values))


@pytest.fixture
def many_receipts(spark):
    """Lines of 1,500 invented receipts, and their product sets. Eight products sell together often."""
    rng = random.Random(5)
    sets = [frozenset(rng.sample("abcdefgh弁茶", rng.randint(1, 9))) for _ in range(1500)]
    rows = [(str(number), item) for number, items in enumerate(sets) for item in [*items, min(items)]]
    return spark.createDataFrame(rows, "receipt_id string, item_name string").repartition(3), sets


def test_large_itemsets_are_counted_in_parts(many_receipts, monkeypatch):
    """Sets of many sizes, counted over slices that don't end at a full word of bits."""
    monkeypatch.setattr(market_basket, "MARKS", 1000)
    lines, sets = many_receipts
    want = {tuple(_utf8_sorted(k)): v for k, v in _apriori(sets, 0.1 * len(sets)).items()}
    rows = market_basket.frequent_itemsets(lines, 0.1).collect()
    assert {tuple(r.items): r.receipts for r in rows} == want and len(rows) == len(want)
    assert max(map(len, want)) >= 4


def test_itemset_counts_alone_are_shuffled(spark, many_receipts):
    """Ten times the receipts don't shuffle more rows once the baskets are built."""
    lines, sets = many_receipts
    kept = market_basket.baskets(lines)
    pairs = {(0,): [1, 2], (1,): [2]}
    counts = market_basket.candidate_counts(kept.coalesce(1), ["a", "b", "c"], pairs)
    more = market_basket.candidate_counts(kept.crossJoin(spark.range(10)).coalesce(1), ["a", "b", "c"], pairs)
    want = [sum(1 for s in sets if set(pair) <= s) for pair in ("ab", "ac", "bc")]
    assert sorted(map(tuple, counts.collect())) == list(enumerate(want))
    assert sorted(map(tuple, more.collect())) == [(i, 10 * n) for i, n in enumerate(want)]
