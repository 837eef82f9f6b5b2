"""Basket segments and the demand forecast: built inputs and held-out accuracy."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from konbini.plans import forecast
from konbini.sources import read_pos_lines


def _line(receipt, category, item, day="01", qty=1):
    # A made-up receipt line for the test.
    return ("駅前1", receipt, "2014", "01", day, "3", "0", "12", "00", "00", "1", "2", item, None, 100, qty, 100 * qty, None, "001", category)


def test_forecast_horizon_shape(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.01")
    fc = forecast.category_demand_forecast(lines)
    last = forecast.daily_units(lines).agg(F.max("date")).first()[0]
    per_category = fc.groupBy("category_name").agg(F.count("*").alias("n"), F.min("forecast_date").alias("first"), F.max("forecast_date").alias("last")).collect()
    assert per_category
    for r in per_category:
        assert r.n == 28
        assert r.first == last + datetime.timedelta(days=1)
        assert r.last == last + datetime.timedelta(days=28)
    assert fc.filter(F.col("units_forecast") < 0).count() == 0


def test_forecast_beats_flat_means_on_held_out_weeks(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.1").cache()
    daily = forecast.daily_units(lines).toPandas().pivot(index="date", columns="category_name", values="units")
    daily.index = daily.index.map(datetime.date.toordinal)
    # Sales begin in 2013; single earlier lines carry wrong dates.
    daily = daily.reindex(range(datetime.date(2013, 1, 1).toordinal(), daily.index.max() + 1)).fillna(0)
    for periods_ago in (1, 3, 6, 9):
        cut = len(daily) - 28 * periods_ago
        history, actual = daily.iloc[:cut], daily.iloc[cut : cut + 28]
        as_of = datetime.date.fromordinal(history.index.max())
        found = forecast.category_demand_forecast(lines, as_of=as_of).toPandas()
        found = found.pivot(index="forecast_date", columns="category_name", values="units_forecast")
        assert len(found) == 28
        error = (actual - found.iloc[0]).abs().sum().sum()
        assert error < (actual - history.mean()).abs().sum().sum()
        assert error < (actual - history.iloc[-28:].mean()).abs().sum().sum()
    lines.unpersist()
