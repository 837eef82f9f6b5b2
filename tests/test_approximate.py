"""Approximate queries, checked against exact answers within their bounds."""

from __future__ import annotations

import math

import pytest

from konbini.plans import analytics
from tests.helpers import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_receipts_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r.category_name: (r.approx_receipts, r.lines) for r in analytics.run_approx_receipts_by_category(spark, tables).collect()}
    exact = duckdb_rows(tables, "SELECT category_name, count(DISTINCT receipt_id), count(*) FROM pos_lines GROUP BY 1")
    assert set(got) == {c for c, _, _ in exact}
    for category, receipts, lines in exact:
        approx, got_lines = got[category]
        assert got_lines == lines
        assert abs(approx - receipts) <= 0.05 * receipts, category


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_receipt_total_quantiles_within_rank_error(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    totals = duckdb_rows(
        tables,
        "SELECT max(buyer_sex), CAST(sum(line_total) AS BIGINT) FROM pos_lines GROUP BY receipt_id",
    )
    groups: dict = {}
    for sex, total in totals:
        groups.setdefault(sex, []).append(total)
    rows = analytics.run_approx_receipt_total_quantiles_by_sex(spark, tables).collect()
    assert {r.buyer_sex for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.buyer_sex])
        n = len(values)
        assert r.receipts == n
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a receipt total"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_items_bounds(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    per_item = dict(duckdb_rows(tables, "SELECT item_name, CAST(sum(quantity) AS BIGINT) FROM pos_lines GROUP BY 1"))
    total = sum(per_item.values())
    got = {r.item_name: r.approx_units for r in analytics.run_approx_top_items(spark, tables).collect()}
    for item, units in per_item.items():
        if units >= 0.01 * total:
            assert item in got
    for item, approx in got.items():
        assert per_item[item] >= 0.005 * total
        assert abs(approx - per_item[item]) <= 0.001 * total
