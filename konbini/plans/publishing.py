"""Sales figures that may leave the company."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.operators import period_key
from konbini.sources import fresh_folder, read_pos_lines, save_table

#: What sales are grouped by; each further level leaves out the last one left.
PUBLISHED_KEYS = ["year_month", "category_name", "location", "buyer_sex", "buyer_age"]


def publishable_sales(lines: DataFrame, least_receipts: int = 10) -> DataFrame:
    """Sales in groups of at least ``least_receipts`` receipts each, as finely as that allows.

    Lines in a smaller group pass to the next level, which groups them without
    the last key, down to month and category. What is too small even there
    isn't published. No line counts twice; a key left out is NULL.

    The lines are summed up per receipt first, and each level passes on fewer
    rows than it got.
    """
    sums = [F.sum("units").alias("units"), F.sum("amount").alias("amount")]
    rest = lines.select(
        period_key("month").alias("year_month"), *PUBLISHED_KEYS[1:], "receipt_id", F.col("quantity").alias("units"), F.col("line_total").alias("amount")
    )
    published = []
    for level in range(1, 5):
        keys = PUBLISHED_KEYS[: len(PUBLISHED_KEYS) + 1 - level]
        rest = save_table(rest.groupBy(*keys, "receipt_id").agg(*sums), fresh_folder(lines.sparkSession, "unpublished"))
        groups = rest.groupBy(*keys).agg(F.count(F.lit(1)).alias("receipts"), *sums).where(F.col("receipts") >= least_receipts)
        groups = save_table(groups, fresh_folder(lines.sparkSession, "published"))
        left_out = [F.lit(None).cast("string").alias(key) for key in PUBLISHED_KEYS[len(keys) :]]
        published.append(groups.select(F.lit(level).alias("level"), *keys, *left_out, "receipts", "units", "amount"))
        same = reduce(lambda a, b: a & b, [rest[key].eqNullSafe(groups[key]) for key in keys])
        rest = rest.join(groups, same, "left_anti")
    return reduce(DataFrame.unionByName, published)


def run_publishable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publishable sales of ``tables_dir``."""
    return publishable_sales(read_pos_lines(spark, tables_dir))
