"""Daily demand forecast per category for the weeks after the last sale.

The forecast is the mean of a category's daily units over its whole history,
in which a day counts half as much as one ``half_life_days`` later. So it
follows the trend, while a category that has not sold lately still gets a
forecast. Days without sales of a category count as zero.

The history is one row per category and date, and the model one grouped sum
over it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.operators import calendar_date
from konbini.sources import fresh_folder, read_pos_lines, save_table


def daily_units(lines: DataFrame) -> DataFrame:
    """Units per category and calendar date."""
    dated = lines.withColumn("date", calendar_date())
    return dated.filter(F.col("date").isNotNull()).groupBy("category_name", "date").agg(F.sum("quantity").alias("units"))


def category_demand_forecast(
    lines: DataFrame, horizon_days: int = 28, half_life_days: int = 180, as_of: datetime.date | None = None
) -> DataFrame:
    """Forecast units per category for each of the ``horizon_days`` days after
    ``as_of`` (default: the last sale date), learned from all days up to it.
    A category whose returns outweigh its sales is forecast as zero."""
    daily = save_table(daily_units(lines), fresh_folder(lines.sparkSession, "daily_units"))
    last = daily.agg(F.max("date")).scalar() if as_of is None else F.lit(as_of)
    daily = daily.filter(F.col("date") <= last).withColumn("_last", last)
    weight = F.pow(F.lit(0.5), F.datediff("_last", "date") / half_life_days)
    # Stray lines carry dates before the first real sale; those days hold next to nothing and don't count as history.
    by_date = daily.groupBy("date", "_last").agg(F.sum("units").alias("units"))
    trading = by_date.filter(F.col("units") >= 0.1 * by_date.agg(F.avg("units")).scalar())
    all_days = trading.agg(F.sum(weight)).scalar()
    model = daily.groupBy("category_name", "_last").agg((F.sum(F.col("units") * weight) / all_days).alias("level"))
    days = F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))
    return model.select(
        "category_name", F.explode(days).alias("forecast_date"), F.greatest("level", F.lit(0.0)).alias("units_forecast")
    )


def run_category_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28-day category forecast from the POS lines in ``tables_dir``."""
    return category_demand_forecast(read_pos_lines(spark, tables_dir))
