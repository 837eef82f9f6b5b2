"""Probable stockouts on hand-made sales."""

from __future__ import annotations

import datetime

from konbini.plans.stockouts import probable_stockouts

SCHEMA = "store_code string, item_name string, category_name string, sale_date date, quantity long"


def test_gaps_within_and_at_the_end(spark):
    def day(n):
        return datetime.date(2015, 1, 1) + datetime.timedelta(n)

    # 40 days. Tea sells twice a day but for days 10-14 and from day 36 on; 62 sales, so 5 days are worth 7.75.
    rows = [("A", "tea", "drinks", day(d), 3) for d in range(36) if not 10 <= d < 15 for _ in range(2)]
    rows += [("A", "tea", "drinks", day(12), -1), ("A", "tea", "drinks", day(13), 0)]
    # Rice sells from day 30 on, so that the days before are no gap.
    rows += [("B", "rice", "food", day(d), 1) for d in range(30, 40)]
    found = probable_stockouts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("A", "tea", "drinks", day(10), day(14), 5, 62 * 3 * 5 / 40)]
    # One expected sale less, and the four days at the end count too.
    ends = probable_stockouts(spark.createDataFrame(rows, SCHEMA), least_expected=6).collect()
    assert sorted((r["first_day"], r["last_day"], r["days"]) for r in ends) == [(day(10), day(14), 5), (day(36), day(39), 4)]


def test_no_sales(spark):
    assert probable_stockouts(spark.createDataFrame([], SCHEMA)).collect() == []
