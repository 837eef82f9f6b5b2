"""Reports kept current as delivered lines are loaded.

The ingest writes, for every micro-batch, the grouped sums of that batch's
accepted lines to a folder of their own. A report is the sum over all
folders. A batch that is replayed after a stop replaces its folder, so it
counts once wherever the stop came; late files count in full whatever their
sale date; and no state is kept beyond these sums.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.operators import period_key, receipts, wide_revenue
from konbini.plans import reports
from konbini.schema import POS_SCHEMA


@dataclass(frozen=True)
class LiveReport:
    """``partial`` sums up one batch of lines; ``combine`` makes the report from the sums of all batches."""

    partial: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def current_report(spark: SparkSession, table_path: str, report: LiveReport) -> DataFrame:
    """The report over all batches loaded so far.

    Reading with the present schema widens sums that were stored in 64 bits.
    """
    schema = report.partial(spark.createDataFrame([], POS_SCHEMA)).schema
    return report.combine(spark.read.schema(schema).parquet(table_path))


def _total(name: str):
    return F.sum(name).cast("bigint").alias(name)


def category_daily_units(lines: DataFrame) -> DataFrame:
    """Units and revenue per category and unpadded sale date. The revenue stays
    wide until all batches are combined; a total beyond 64 bits is then NULL."""
    return lines.groupBy("category_name", period_key("date").alias("sale_date")).agg(
        F.sum("quantity").alias("units"), wide_revenue().alias("revenue")
    )


def receipt_day_amounts(lines: DataFrame) -> DataFrame:
    """Stored amount per (location, sale date, receipt). A receipt's lines can
    come in several batches, so it is counted only when all are combined."""
    dated = lines.withColumn("sale_date", period_key("date"))
    return dated.groupBy("location", "sale_date", "receipt_id").agg(F.sum("line_total").alias("amount"))


def store_daily_amount(receipt_days: DataFrame) -> DataFrame:
    """Receipts and stored amount per (location, sale date)."""
    per_receipt = receipt_days.groupBy("location", "sale_date", "receipt_id").agg(_total("amount"))
    return per_receipt.groupBy("location", "sale_date").agg(F.count(F.lit(1)).alias("receipts"), _total("amount"))


STREAM_REPORTS = {
    "rice_ball_units_by_item": LiveReport(
        reports.rice_ball_units_by_item, lambda sums: sums.groupBy("item_name").agg(_total("units"))
    ),
    "alcohol_units_by_hour": LiveReport(
        reports.alcohol_units_by_hour, lambda sums: sums.groupBy("sale_hour").agg(_total("units"))
    ),
    "category_daily_units": LiveReport(
        category_daily_units,
        lambda sums: sums.groupBy("category_name", "sale_date").agg(
            _total("units"), F.sum("revenue").try_cast("bigint").alias("revenue")
        ),
    ),
    "receipt_totals": LiveReport(
        lambda lines: receipts(lines, "receipt_id", ["buyer_sex"], "line_total"),
        lambda sums: sums.groupBy("receipt_id").agg(F.max("buyer_sex").alias("buyer_sex"), _total("receipt_total")),
    ),
    "store_daily_amount": LiveReport(receipt_day_amounts, store_daily_amount),
}
