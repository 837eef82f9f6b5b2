"""Spells in which a store sold none of a product that normally sells there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.sources import read_priced_sales


def probable_stockouts(sales: DataFrame, least_expected: int = 7) -> DataFrame:
    """Gaps in a product's sales at a store that are too long to be chance.

    A gap counts if at least ``least_expected`` sales were to be expected in its
    days, at the product's mean rate there. ``missed_units`` is what it would
    have sold. Days before the first sale don't count, as the store may not
    have stocked the product yet. Returns are no sales.

    Sales are summed up by day first, so a product at a store is at most one
    row per day when its gaps are sought.
    """
    keys = ["store_code", "item_name", "category_name"]
    dates = sales.agg(F.min("sale_date").alias("_from"), F.max("sale_date").alias("_to"))
    span = dates.select(F.datediff("_to", "_from") + 1).scalar()
    sold = sales.where("quantity > 0").groupBy(*keys, "sale_date")
    daily = sold.agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"))
    product = Window.partitionBy(*keys)
    next_sale = F.lead("sale_date").over(product.orderBy("sale_date"))
    gaps = daily.select(
        *keys,
        F.date_add("sale_date", 1).alias("first_day"),
        F.coalesce(F.date_sub(next_sale, 1), dates.select("_to").scalar()).alias("last_day"),
        F.sum("sales").over(product).alias("sales"),
        F.sum("units").over(product).alias("units"),
    )
    days = (F.datediff("last_day", "first_day") + 1).cast("bigint")
    long_gaps = gaps.withColumn("days", days).where((F.col("days") > 0) & (F.col("sales") * F.col("days") >= least_expected * span))
    return long_gaps.select(*keys, "first_day", "last_day", "days", (F.col("units") * F.col("days") / span).alias("missed_units"))


def run_probable_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probable stockouts in ``tables_dir``."""
    return probable_stockouts(read_priced_sales(spark, tables_dir))
