"""How demand answers to prices, from a year of priced sales.

All queries start from sums per product and week, which Spark combines
before its shuffle; what follows works on one row per product and week. Weeks
run Monday to Sunday. Equal rows are separate sales and returns subtract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.sources import fresh_folder, read_priced_sales, save_table

PRODUCT = ["item_name", "category_name"]


def _week() -> Column:
    """The Monday of a sale's week."""
    return F.date_trunc("week", "sale_date").cast("date")


def _week_number() -> Column:
    return F.floor(F.unix_date("week") / 7)


def price_change_effect(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean daily units of each product before and after a lasting price change.

    A product's price in a week is its most frequent unit price, the lower
    one on a tie. A change is a week from which one price holds for ``weeks``
    weeks, after another one held in the ``weeks`` weeks before. Weeks without
    sales don't break a price, but at least one earlier week needs one. Changes
    whose weeks reach beyond the first or last sale date are left out.
    """
    per_price = sales.groupBy(*PRODUCT, _week().alias("week"), "unit_price").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    weekly = per_price.groupBy(*PRODUCT, "week").agg(
        F.max(F.struct("sales", (-F.col("unit_price")).alias("low"))).alias("top"),
        F.sum("units").alias("units"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    weekly = save_table(weekly.withColumn("price", -F.col("top.low")).drop("top"), fresh_folder(sales.sparkSession, "weekly_prices"))
    by_week = Window.partitionBy(*PRODUCT).orderBy(_week_number())
    before, after = by_week.rangeBetween(-weeks, -1), by_week.rangeBetween(0, weeks - 1)
    days = 7 * weeks
    changes = weekly.select(
        *PRODUCT,
        F.col("week").alias("change_week"),
        F.min("price").over(before).alias("old_price"),
        F.col("price").alias("new_price"),
        (F.sum("units").over(before) / days).alias("daily_units_before"),
        (F.sum("units").over(after) / days).alias("daily_units_after"),
        F.max("price").over(before).alias("_old_high"),
        F.min("price").over(after).alias("_new_low"),
        F.max("price").over(after).alias("_new_high"),
    )
    lasting = (F.col("old_price") == F.col("_old_high")) & (F.col("_new_low") == F.col("_new_high"))
    covered = (F.date_sub("change_week", days) >= weekly.agg(F.min("first_date")).scalar()) & (
        F.date_add("change_week", days - 1) <= weekly.agg(F.max("last_date")).scalar()
    )
    return changes.filter(lasting & (F.col("old_price") != F.col("new_price")) & covered).drop("_old_high", "_new_low", "_new_high")


def category_price_elasticity(sales: DataFrame, min_pairs: int = 3, min_spread: float = 1e-6) -> DataFrame:
    """Per category, the slope of weekly unit changes on price changes.

    Both changes are logarithms of one week's value over the week before. The
    price change compares the mean price of the products sold in both weeks,
    so that a shift between products is no price change. The slope is NULL
    with fewer than ``min_pairs`` pairs of weeks or prices that never differ
    by more than ``min_spread``. Only whole weeks count; every category has a
    row.
    """
    per_item = sales.groupBy(*PRODUCT, _week().alias("week")).agg(
        F.avg("unit_price").alias("price"),
        F.sum("quantity").alias("units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    per_item = save_table(per_item, fresh_folder(sales.sparkSession, "weekly_items"))
    whole = (F.col("week") >= per_item.agg(F.min("first_date")).scalar()) & (
        F.date_add("week", 6) <= per_item.agg(F.max("last_date")).scalar()
    )
    next_week = Window.partitionBy(*PRODUCT).orderBy(_week_number()).rangeBetween(1, 1)
    weekly = (
        per_item.filter(whole)
        .withColumn("next_price", F.max("price").over(next_week))
        .groupBy("category_name", "week")
        .agg(
            F.sum("units").alias("units"),
            F.avg(F.when(F.col("next_price").isNotNull(), F.col("price"))).alias("price"),
            F.avg("next_price").alias("next_price"),
        )
    )
    next_units = F.max("units").over(Window.partitionBy("category_name").orderBy(_week_number()).rangeBetween(1, 1))
    used = (F.col("units") > 0) & (F.col("next_units") > 0) & (F.col("price") > 0) & (F.col("next_price") > 0)
    pairs = (
        weekly.withColumn("next_units", next_units)
        .filter(used)
        .select(
            "category_name",
            F.log(F.col("next_units") / F.col("units")).alias("units_change"),
            F.log(F.col("next_price") / F.col("price")).alias("price_change"),
        )
    )
    slopes = pairs.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.max("price_change") - F.min("price_change")).alias("spread"),
        F.regr_slope("units_change", "price_change").alias("slope"),
    )
    known = (F.col("pairs") >= min_pairs) & (F.col("spread") > min_spread)
    return (
        per_item.select("category_name")
        .distinct()
        .join(slopes, "category_name", "left")
        .select("category_name", F.coalesce("pairs", F.lit(0)).alias("week_pairs"), F.when(known, F.col("slope")).alias("elasticity"))
    )


def sale_price_as_of(sales: DataFrame) -> DataFrame:
    """Every sale with its product's regular price that day, and since when it has held.

    A week sets a product's price if one unit price stands on at least two of
    its rows and on more than half of them; markdowns and typing errors don't.
    The price holds from that Monday until another week sets one. A week that
    sets the same price again doesn't count as a change. Both columns are NULL
    before the first set price.

    The price in force is worked out once per product and week. A sale then
    finds it by its own week, an equality join instead of one over date ranges.
    """
    per_price = sales.groupBy(*PRODUCT, _week().alias("week"), "unit_price").agg(F.count(F.lit(1)).alias("rows"))
    top = F.max(F.struct("rows", "unit_price"))
    regular = (F.col("top.rows") >= 2) & (2 * F.col("top.rows") > F.col("all_rows"))
    weekly = (
        per_price.groupBy(*PRODUCT, "week")
        .agg(top.alias("top"), F.sum("rows").alias("all_rows"))
        .select(*PRODUCT, "week", F.when(regular, F.col("top.unit_price")).alias("set_price"))
    )
    by_week = Window.partitionBy(*PRODUCT).orderBy("week")
    before = F.last("set_price", ignorenulls=True).over(by_week.rowsBetween(Window.unboundedPreceding, -1))
    changed = F.col("set_price").isNotNull() & ~F.col("set_price").eqNullSafe(before)
    until_now = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = weekly.withColumn("changed_week", F.when(changed, F.col("week"))).select(
        *PRODUCT,
        "week",
        F.last("set_price", ignorenulls=True).over(until_now).alias("price_in_force"),
        F.last("changed_week", ignorenulls=True).over(until_now).alias("in_force_since"),
    )
    return sales.withColumn("week", _week()).join(in_force, [*PRODUCT, "week"]).select(*sales.columns, "price_in_force", "in_force_since")


def run_price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of every lasting price change in ``tables_dir``."""
    return price_change_effect(read_priced_sales(spark, tables_dir))


def run_category_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price elasticity of every category in ``tables_dir``."""
    return category_price_elasticity(read_priced_sales(spark, tables_dir))


def run_sale_price_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regular price in force at every sale in ``tables_dir``."""
    return sale_price_as_of(read_priced_sales(spark, tables_dir))
