"""Launch weeks of new items, worked out by hand."""

from __future__ import annotations

import datetime

from konbini.plans.analytics import new_item_first_weeks
from konbini.schema import NEW_ITEM, POS_SCHEMA


def _lines(spark, sales):
    rows = []
    for receipt, item, day, units in sales:
        known = {"receipt_id": receipt, "item_name": item, "quantity": units, "category_name": NEW_ITEM}
        known |= {"sale_year": day[:4], "sale_month": day[5:7], "sale_day": day[8:]}
        rows.append(tuple(known.get(field.name) for field in POS_SCHEMA))
    return spark.createDataFrame(rows, POS_SCHEMA)


def test_a_stray_early_date_does_not_move_the_launch(spark):
    # Made-up sales: 30 units from 1 March on, the last on day 28, and one line dated a year too early.
    sales = [("r0", "プリン", "2012-03-01", 1), ("r1", "プリン", "2013-03-01", 10), ("r1", "プリン", "2013-03-01", 5)]
    sales += [("r2", "プリン", "2013-03-28", 15), ("r3", "プリン", "2013-03-29", 40)]
    rows = [tuple(r) for r in new_item_first_weeks(_lines(spark, sales)).collect()]
    # Units of the 28 days from each date: 1, 30, 55 and 40, on average 31.5; the first is below a tenth of that.
    assert rows == [("プリン", datetime.date(2013, 3, 1), 30, 2, 1)]


def test_a_product_with_returns_only_keeps_its_row(spark):
    # Made-up returns: no period reaches a tenth of the negative mean.
    sales = [("r1", "プリン", "2013-03-01", -1), ("r2", "プリン", "2013-03-05", -1)]
    rows = [tuple(r) for r in new_item_first_weeks(_lines(spark, sales)).collect()]
    assert rows == [("プリン", datetime.date(2013, 3, 1), -2, 2, 0)]
