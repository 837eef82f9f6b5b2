"""Weekly units per store and category for the weeks ahead, adding up to all totals.

A single store sells too little of a category to tell its trend. So a store's
part in all sales is taken from the whole history, and the level of a
category from all stores, with recent weeks counting most.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.sources import fresh_folder, read_priced_sales, save_table

FORECAST_SCHEMA = "store_code string, category_name string, week date, units double"


def store_category_forecast(sales: DataFrame, horizon_weeks: int = 4, half_life_weeks: float = 1.5) -> DataFrame:
    """Forecast units for each store, category and week, with their totals.

    A NULL store or category stands for all of them. Weeks run Monday to Sunday,
    and only those wholly within the sale dates are learned from; without one
    there is no forecast. Returns subtract, but no forecast is negative.

    Totals are sums of the pairings, so they always agree. The sales are read
    once and summed up by store, category and week.
    """
    spark = sales.sparkSession
    first_day, last_day = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    monday = first_day and first_day + datetime.timedelta(-first_day.weekday() % 7)
    weeks = ((last_day - monday).days + 1) // 7 if monday else 0
    if weeks < 1:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    age = F.lit(weeks - 1) - F.floor(F.datediff("sale_date", F.lit(monday)) / 7)
    weekly = sales.groupBy("store_code", "category_name", age.alias("age")).agg(F.sum("quantity").alias("units"))
    weekly = save_table(weekly, fresh_folder(spark, "weekly_units"))

    whole_week = F.col("age").between(0, weeks - 1)
    in_history = F.when(whole_week, F.col("units")).otherwise(0)
    recent = in_history * F.pow(F.lit(0.5), F.when(whole_week, F.col("age")).otherwise(0) / half_life_weeks)
    all_weights = sum(0.5 ** (a / half_life_weeks) for a in range(weeks))
    stores = weekly.groupBy("store_code").agg(F.greatest(F.sum(in_history), F.lit(0)).alias("sold"))
    categories = weekly.groupBy("category_name").agg(F.greatest(F.sum(recent) / all_weights, F.lit(0.0)).alias("level"))
    sold = stores.agg(F.sum("sold")).first()[0]
    # The result holds every store with every category, sold there or not.
    pairings = stores.crossJoin(categories).withColumn("units", F.col("level") * F.col("sold") / max(sold, 1))
    ahead = [F.lit(monday + datetime.timedelta(7 * (weeks + w))) for w in range(horizon_weeks)]
    totals = pairings.cube("store_code", "category_name").agg(F.sum("units").alias("units"))
    return totals.select("store_code", "category_name", F.explode(F.array(*ahead)).alias("week"), "units")


def run_store_category_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast for the four weeks after the sales in ``tables_dir``."""
    return store_category_forecast(read_priced_sales(spark, tables_dir))
