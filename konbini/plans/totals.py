"""Totals at every level, and receipt counts for any period.

Both answer many questions from one pass over the lines: the cube holds every
subtotal, and the daily summaries are small sketches that can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from konbini.operators import period_key
from konbini.sources import fresh_folder, read_pos_lines, save_table

CUBE_KEYS = ["location", "year_month", "category_name"]
#: Sketches of 2**14 registers: a standard error of about 0.8%, and next to none for small counts.
SKETCH_SIZE = 14


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, receipts, units, revenue and amount by store location, month and category, with every subtotal.

    A NULL key stands for all its values. A receipt counts once in every group
    it lies in. So among its rows in each group of each level, one is marked;
    the marks are then summed up like any other measure, and only the sums by all
    three keys, a small table, are taken to the eight levels.
    """
    month = period_key("month").alias("year_month")
    per_receipt = lines.groupBy("location", month, "category_name", "receipt_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.sum("line_total").alias("amount"),
    )
    sums = [F.sum(name).alias(name) for name in ("lines", "units", "revenue", "amount")]
    # Every level's keys start one of three orders, so each receipt's rows are sorted three times and shuffled once.
    marks, marked = {0: F.lit(1)}, per_receipt
    for turn in range(3):
        order = CUBE_KEYS[turn:] + CUBE_KEYS[:turn]
        for size in range(1 if turn else 0, 3):
            level = sum(4 >> CUBE_KEYS.index(key) for key in order[size:])
            place = F.row_number().over(Window.partitionBy("receipt_id", *order[:size]).orderBy(*order[size:]))
            marked = marked.withColumn(f"mark_{level}", (place == 1).cast("int"))
            marks[level] = F.col(f"mark_{level}")
    finest = marked.groupBy(*CUBE_KEYS).agg(*sums, *[F.sum(marks[level]).alias(f"receipts_{level}") for level in range(8)])
    receipts = F.array(*[F.sum(f"receipts_{level}") for level in range(8)])
    leveled = finest.cube(*CUBE_KEYS).agg(F.grouping_id().alias("level"), receipts.alias("receipts"), *sums)
    return leveled.select(*CUBE_KEYS, "lines", F.get("receipts", F.col("level").cast("int")).alias("receipts"), "units", "revenue", "amount")


def daily_receipt_sketches(lines: DataFrame) -> DataFrame:
    """``(category_name, day, receipts)``: a mergeable summary of each day's receipts; lines without a calendar date are left out."""
    parts = [F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).try_cast("int")) for c in ("sale_year", "sale_month", "sale_day")]
    day = F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    dated = lines.select("category_name", day.alias("day"), "receipt_id").where("day IS NOT NULL")
    return dated.groupBy("category_name", "day").agg(F.hll_sketch_agg("receipt_id", F.lit(SKETCH_SIZE)).alias("receipts"))


def receipts_for_any_period(sketches: DataFrame) -> DataFrame:
    """Receipts per category for every run of months between two months with sales.

    Days are merged into months once. Each first month then takes in one month
    after the other, so a period costs one merge whatever its length.
    """
    monthly = sketches.groupBy("category_name", F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("receipts").alias("receipts"))
    monthly = save_table(monthly, fresh_folder(sketches.sparkSession, "monthly_receipts"))
    firsts = monthly.select("category_name", F.col("month").alias("first_month"))
    periods = firsts.join(monthly, "category_name").where("first_month <= month")
    growing = Window.partitionBy("category_name", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = F.hll_sketch_estimate(F.hll_union_agg("receipts").over(growing)).cast("double")
    return periods.select("category_name", "first_month", F.col("month").alias("last_month"), count.alias("approx_receipts"))


def run_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of ``tables_dir`` with every subtotal."""
    return sales_cube(read_pos_lines(spark, tables_dir))


def run_receipts_for_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the daily summaries of ``tables_dir`` and answers every period from them."""
    sketches = save_table(daily_receipt_sketches(read_pos_lines(spark, tables_dir)), fresh_folder(spark, "daily_receipts"))
    return receipts_for_any_period(sketches)
