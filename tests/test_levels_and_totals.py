"""Sales levels against every possible cut, and period counts against exact ones."""

from __future__ import annotations

import datetime
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from konbini.plans.levels import level_starts, store_sales_change_points
from konbini.plans.totals import daily_receipt_sketches, receipts_for_any_period, run_receipts_for_any_period
from konbini.sources import read_pos_lines


def _cuts(n, least, start=0):
    yield [start]
    for at in range(start + least, n - least + 1):
        for rest in _cuts(n, least, at):
            yield [start, *rest]


def _best_cut(amounts):
    n = len(amounts)
    v = Fraction(sum((b - a) ** 2 for a, b in zip(amounts, amounts[1:])), 2 * (n - 1))

    def cost(starts):
        parts = [amounts[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(sum((y - Fraction(sum(p), len(p))) ** 2 for y in p) for p in parts) + Fraction(3 * math.log(n)) * v * len(parts)

    return min(_cuts(n, 4), key=lambda starts: (cost(starts), len(starts), starts))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 6) | st.sampled_from([0, 0, 50]), min_size=8, max_size=17))
def test_levels_equal_the_best_of_all_cuts(amounts):
    assert level_starts(amounts) == _best_cut(amounts)


def test_planted_shift_is_found_and_nothing_else(spark):
    monday = datetime.date(2015, 1, 5)
    rows = [("A", monday + datetime.timedelta(7 * w), 100 + w % 3 + 80 * (w >= 12), 1) for w in range(30)]
    rows += [("B", monday + datetime.timedelta(7 * w + 6), 50 + w % 2, 2) for w in range(30)]
    rows += [("C", monday - datetime.timedelta(1), 9, 1)]  # only on a day before the first whole week
    sales = spark.createDataFrame(rows, "store_code string, sale_date date, unit_price long, quantity long")
    found = [tuple(r) for r in store_sales_change_points(sales).orderBy("store_code", "start_week").collect()]
    assert [(r[0], r[1], r[2]) for r in found] == [("A", monday, 12), ("A", monday + datetime.timedelta(84), 18), ("B", monday, 30), ("C", monday, 30)]
    assert found[0][3:] == (101.0, None) and found[1][3:] == (181.0, 80.0) and found[3][3:] == (0.0, None)
    assert store_sales_change_points(sales.limit(0)).collect() == []


def test_period_counts_are_close_and_small_ones_exact(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = read_pos_lines(spark, tables).select("category_name", "receipt_id", "sale_year", "sale_month").distinct().collect()
    months = {}
    for line in lines:
        month = datetime.date(int(line["sale_year"]), int(line["sale_month"]), 1)
        months.setdefault(line["category_name"], {}).setdefault(month, set()).add(line["receipt_id"])
    found = run_receipts_for_any_period(spark, tables).collect()
    assert len(found) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for category, first, last, count in found:
        exact = len(set().union(*(receipts for month, receipts in months[category].items() if first <= month <= last)))
        assert abs(count - exact) <= 0.05 * exact, (category, first, last)


def test_a_receipt_counts_once_and_bad_dates_not_at_all(spark):
    rows = [("r1", "2014", "1", "31"), ("r1", "2014", "02", "1"), ("r2", "2014", "2", "28"), ("r3", "2014", "2", "30"), ("r4", "x", "2", "3")]
    lines = spark.createDataFrame([(*r, "tea") for r in rows], "receipt_id string, sale_year string, sale_month string, sale_day string, category_name string")
    found = receipts_for_any_period(daily_receipt_sketches(lines)).collect()
    assert {(r["first_month"].month, r["last_month"].month): r["approx_receipts"] for r in found} == {(1, 1): 1, (1, 2): 2, (2, 2): 2}
