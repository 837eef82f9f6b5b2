"""Relations that must hold between the reports on any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from konbini.plans import reports
from konbini.schema import CONDOM
from konbini.sources import read_pos_lines


def _total(df, column) -> int:
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_totals_agree(spark, data_dir, folder):
    lines = read_pos_lines(spark, f"{data_dir}/{folder}")
    assert _total(reports.rice_ball_units_total(lines), "units") == _total(reports.rice_ball_units_by_item(lines), "units")
    condom_units = _total(lines.filter(F.col("category_name") == CONDOM), "quantity")
    for name in ("condom_units_by_year", "condom_units_by_month", "condom_units_by_weekday", "condom_units_by_age", "condom_units_by_location", "condom_units_by_sex"):
        assert _total(reports.REPORTS[name].compute(lines), "units") == condom_units, name
    assert _total(reports.receipt_totals(lines), "receipt_total") == _total(lines, "line_total")
    baskets = reports.alcohol_basket_lines(lines)
    assert _total(baskets, "quantity") == _total(reports.alcohol_units_by_hour(lines), "units") + _total(
        reports.items_bought_with_alcohol(baskets), "units"
    )


def test_repartitioning_changes_nothing(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.01")
    shuffled = lines.repartition(7, F.rand(seed=3))
    for name, report in reports.REPORTS.items():
        compute = report.compute
        if report.source == "lines":
            a, b = compute(lines), compute(shuffled)
        else:
            first = reports.REPORTS[report.source].compute
            a, b = compute(first(lines)), compute(first(shuffled))
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr), name
