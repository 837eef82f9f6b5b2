"""Queries over text: delivered POS files and stored reports of earlier runs.

Delivered POS files arrive as text lines (``pos_drops``); a file delivered
twice repeats its lines, so every query first keeps one row per delivered
line ``(drop_file, line_no)``. Stored reports (``report_files``) are the
tab-separated outputs of earlier runs that second-stage jobs read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.functions import or_fail
from konbini.operators import average_payment, co_purchased
from konbini.plans import reports
from konbini.schema import ALCOHOL_KEYWORDS
from konbini.sources import (
    delivered_lines,
    fresh_folder,
    parse_basket_lines,
    parse_pos_text,
    parse_receipt_totals,
    read_basket_report,
    read_pos_drops,
    read_report_files,
    read_report_lines,
    read_sharded_report,
    read_pos_lines,
    save_table,
    write_report,
    write_sharded_report,
)


def delivered_pos_lines(drops: DataFrame, min_fields: int = 20) -> DataFrame:
    """Delivered lines parsed into the 20 POS columns, each delivered line
    once, short lines dropped, unparseable measures NULL."""
    return parse_pos_text(delivered_lines(drops), "line", "drop", min_fields, keep=("drop_file", "line_no"))


def run_pos_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered POS text parsed into typed columns."""
    return delivered_pos_lines(read_pos_drops(spark, tables_dir))


def measure_policy_summary(lines: DataFrame, measure: str = "quantity") -> DataFrame:
    """Lines and units kept under the ``drop`` and ``zero`` bad-number
    policies, computed in one pass (``fail`` would stop the job)."""
    m = F.col(measure)
    totals = lines.agg(
        F.count(m).alias("drop_lines"),
        F.sum(m).alias("drop_units"),
        F.count(F.lit(1)).alias("zero_lines"),
        F.sum(F.coalesce(m, F.lit(0).cast("bigint"))).alias("zero_units"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("drop").alias("policy"), F.col("drop_lines").alias("lines"), F.coalesce("drop_units", F.lit(0).cast("bigint")).alias("units")),
                F.struct(F.lit("zero").alias("policy"), F.col("zero_lines").alias("lines"), F.coalesce("zero_units", F.lit(0).cast("bigint")).alias("units")),
            )
        )
    )


def run_pos_clean_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and units of delivered lines under the drop and zero policies."""
    return measure_policy_summary(run_pos_text_scan(spark, tables_dir))


def _publish_from_text(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    report = reports.REPORTS[name]
    return reports.publish(report, result, fresh_folder(spark, f"{name}_from_text"))


def run_rice_ball_units_by_item_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rice-ball units per product, straight from delivered text."""
    lines = run_pos_text_scan(spark, tables_dir)
    return _publish_from_text(spark, "rice_ball_units_by_item", reports.rice_ball_units_by_item(lines))


def run_rice_ball_revenue_by_date_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rice-ball revenue per sale date, straight from delivered text."""
    lines = run_pos_text_scan(spark, tables_dir)
    return _publish_from_text(spark, "rice_ball_revenue_by_date", reports.rice_ball_revenue_by_date(lines))


def receipt_totals_from_text(drops: DataFrame) -> DataFrame:
    """Per-receipt buyer sex and total from delivered text. Only 17 fields
    are needed, so an empty category does not drop a line."""
    return reports.receipt_totals(delivered_pos_lines(drops, min_fields=17))


def run_receipt_totals_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-receipt totals from the delivered text in ``tables_dir``, written as a text report."""
    result = receipt_totals_from_text(read_pos_drops(spark, tables_dir))
    return _publish_from_text(spark, "receipt_totals", result)


def run_avg_payment_by_sex_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean receipt total per buyer sex from delivered text; writes the
    per-receipt report and the average report."""
    receipt_rows = run_receipt_totals_from_text(spark, tables_dir)
    return _publish_from_text(spark, "avg_payment_by_sex", reports.avg_payment_by_sex(receipt_rows))


def run_receipt_totals_report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-receipt total reports as typed columns."""
    stored = read_report_files(spark, tables_dir, "receipt_totals")
    return parse_receipt_totals(stored, keep=("file", "line_no"))


def run_basket_report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored basket-line reports as typed columns."""
    stored = read_report_files(spark, tables_dir, "alcohol_baskets")
    return parse_basket_lines(stored, keep=("file", "line_no"))


def avg_payment_from_totals(stored_totals: DataFrame) -> DataFrame:
    """Mean total per buyer sex over stored receipt-total lines; a line
    without a parseable total fails the job."""
    checked = stored_totals.withColumn("receipt_total", or_fail("receipt_total", "unparseable receipt total in stored report"))
    return average_payment(checked, ["buyer_sex"])


def run_avg_payment_from_stored_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean receipt total per buyer sex from stored receipt-total reports, written as text."""
    result = avg_payment_from_totals(run_receipt_totals_report_scan(spark, tables_dir))
    folder = fresh_folder(spark, "avg_payment_from_stored_totals")
    kept = save_table(result, f"{folder}/table")
    write_report(kept, f"{folder}/text", ["buyer_sex"], ["avg_payment"])
    return kept


def co_purchased_from_stored(stored_baskets: DataFrame, keywords=ALCOHOL_KEYWORDS) -> DataFrame:
    """Units per non-alcohol (item, category) from stored basket lines.

    Alcohol lines are dropped unread; any other line must have three fields
    and a plain integer quantity, or the job fails.
    """
    message = "stored basket line without three fields and an integer quantity"
    quantity = or_fail(F.when(F.col("category_name").isNotNull(), F.col("quantity")), message)
    return co_purchased(stored_baskets, keywords, quantity)


def run_items_bought_with_alcohol_from_stored_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of non-alcohol products from stored basket reports, written as text."""
    stored = read_report_files(spark, tables_dir, "alcohol_baskets")
    result = co_purchased_from_stored(parse_basket_lines(stored))
    report = reports.REPORTS["items_bought_with_alcohol"]
    return reports.publish(report, result, fresh_folder(spark, "items_bought_with_alcohol_from_stored_baskets"))


def run_report_sink_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rice-ball units-by-item report as text and return the
    written lines."""
    folder = fresh_folder(spark, "report_sink_text")
    write_report(reports.rice_ball_units_by_item(read_pos_lines(spark, tables_dir)), folder, ["item_name"], ["units"])
    return read_report_lines(spark, folder)


def run_report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alcohol basket lines written as a text report and read back as
    typed (receipt_id, item_name, quantity, category_name) columns."""
    report = reports.REPORTS["alcohol_basket_lines"]
    baskets = reports.alcohol_basket_lines(read_pos_lines(spark, tables_dir))
    folder = fresh_folder(spark, "report_scan")
    write_report(baskets, folder, list(report.key_cols), list(report.value_cols))
    return read_basket_report(spark, folder)


def run_report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items bought with alcohol written as ``units<TAB>item_name,category_name``
    text; the lines of the folder."""
    report = reports.REPORTS["items_bought_with_alcohol"]
    baskets = reports.alcohol_basket_lines(read_pos_lines(spark, tables_dir))
    folder = fresh_folder(spark, "report_sink")
    write_report(reports.items_bought_with_alcohol(baskets), folder, list(report.key_cols), list(report.value_cols))
    return read_report_lines(spark, folder)


def run_report_sharded_sorted(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """The rice-ball units-by-item report laid out in ``shards`` sorted files,
    returned as (shard, position, line)."""
    result = reports.rice_ball_units_by_item(read_pos_lines(spark, tables_dir))
    folder = fresh_folder(spark, "report_sharded_sorted")
    write_sharded_report(result, folder, ["item_name"], ["units"], shards=shards)
    return read_sharded_report(spark, folder)

