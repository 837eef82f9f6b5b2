"""The weekly forecast: sums that agree, and less error than recent means on held-out weeks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from konbini.plans.weekly_forecast import store_category_forecast
from konbini.sources import read_priced_sales

SCHEMA = "store_code string, category_name string, sale_date date, quantity long"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_mean_of_recent_weeks(spark, data_dir, folder):
    sales = read_priced_sales(spark, f"{data_dir}/{folder}")
    end = sales.agg(F.max("sale_date")).first()[0]
    end -= datetime.timedelta((end.weekday() + 1) % 7)  # the last Sunday
    cut = end - datetime.timedelta(28)
    found = store_category_forecast(sales.where(F.col("sale_date") <= cut)).toPandas()
    pairings = found.dropna().set_index(["store_code", "category_name", "week"])["units"]
    week = F.date_trunc("week", "sale_date").cast("date").alias("week")
    sold = sales.groupBy("store_code", "category_name", week).agg(F.sum("quantity").alias("units")).toPandas()
    actual = sold.set_index(["store_code", "category_name", "week"])["units"].reindex(pairings.index).fillna(0)
    before = sold[(sold["week"] > cut - datetime.timedelta(28)) & (sold["week"] <= cut)]
    means = before.groupby(["store_code", "category_name"])["units"].sum() / 4
    recent = means.reindex(pairings.index.droplevel("week")).fillna(0).to_numpy()
    assert ((actual - pairings) ** 2).sum() < ((actual - recent) ** 2).sum()


def test_totals_agree_and_all_pairings_are_there(spark):
    monday = datetime.date(2015, 3, 2)
    rows = [("A", "tea", monday + datetime.timedelta(d), 2) for d in range(14)]
    rows += [("B", "rice", monday + datetime.timedelta(d), 1) for d in range(14)]
    rows += [("C", "rice", monday, -3), ("A", "late", monday + datetime.timedelta(15), 9)]
    found = {tuple(r)[:3]: r["units"] for r in store_category_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    weeks = [monday + datetime.timedelta(7 * w) for w in range(2, 6)]
    assert set(found) == {(s, c, w) for s in ("A", "B", "C", None) for c in ("tea", "rice", "late", None) for w in weeks}
    for week in weeks:
        assert found["A", "tea", week] == pytest.approx(14 * 28 / 42)
        assert found["C", None, week] == found[None, "late", week] == 0
        for store in ("A", "B", "C", None):
            assert found[store, None, week] == pytest.approx(sum(found[store, c, week] for c in ("tea", "rice", "late")))
        for category in ("tea", "rice", "late", None):
            assert found[None, category, week] == pytest.approx(sum(found[s, category, week] for s in "ABC"))


def test_no_whole_week_gives_no_forecast(spark):
    sales = spark.createDataFrame([("A", "tea", datetime.date(2015, 3, 4), 1)], SCHEMA)
    assert store_category_forecast(sales).collect() == store_category_forecast(sales.limit(0)).collect() == []
