"""The sixteen sales reports.

Each report is a pure function of the POS lines (or of an earlier report)
that returns a DataFrame, and has a text layout in which it is stored. The
``run_*`` functions read the tables from a folder, compute the report, keep
the typed result as a Parquet table and write the text report beside it,
each in a fresh folder under the session's shared work location.

Bad numbers are handled per report, after the report's filter and only on
the measures it reads: ``fail`` stops the job, ``drop`` skips the line,
``zero`` counts it as 0. Measures of the Parquet table are never NULL, so
the policies matter for lines parsed from text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.functions import or_fail
from konbini.operators import (
    average_payment,
    basket_lines,
    clean_measures,
    co_purchased,
    in_category,
    keyword_match,
    location_code,
    matching_keywords,
    period_key,
    receipts,
    sum_by,
    wide_revenue,
)
from konbini.schema import ALCOHOL_KEYWORDS, CONDOM, NEW_ITEM, RICE_BALL, RICE_BALL_LABEL
from konbini.sources import fresh_folder, read_pos_lines, save_table, write_report


def rice_ball_units_total(lines: DataFrame, category: str = RICE_BALL, label: str = RICE_BALL_LABEL) -> DataFrame:
    """Total units of one category as a single labelled row (none if no line matches)."""
    picked = clean_measures(in_category(lines, category), ["quantity"], "fail")
    return sum_by(picked, [F.lit(label).alias("label")], "quantity", "units")


def rice_ball_units_by_item(lines: DataFrame, category: str = RICE_BALL) -> DataFrame:
    """Units per product name in one category; lines with a bad quantity are skipped."""
    picked = clean_measures(in_category(lines, category), ["quantity"], "drop")
    return sum_by(picked, ["item_name"], "quantity", "units")


def rice_ball_revenue_by_date(lines: DataFrame, category: str = RICE_BALL) -> DataFrame:
    """Revenue (quantity x unit price) per unpadded sale date in one category,
    NULL where it exceeds 64 bits."""
    picked = clean_measures(in_category(lines, category), ["quantity", "unit_price"], "drop")
    return picked.groupBy(period_key("date").alias("sale_date")).agg(wide_revenue().try_cast("bigint").alias("revenue"))


def new_item_units_by_item(lines: DataFrame, category: str = NEW_ITEM) -> DataFrame:
    """Units per product name across the whole new-item category."""
    picked = clean_measures(in_category(lines, category), ["quantity"], "fail")
    return sum_by(picked, ["item_name"], "quantity", "units")


def receipt_totals(lines: DataFrame) -> DataFrame:
    """One row per receipt over all categories: greatest buyer sex and the
    sum of stored line amounts, an unparseable amount counting as 0."""
    cleaned = clean_measures(lines, ["line_total"], "zero")
    return receipts(cleaned, "receipt_id", ["buyer_sex"], "line_total")


def avg_payment_by_sex(receipt_rows: DataFrame) -> DataFrame:
    """Mean receipt total per buyer sex, truncated toward zero."""
    checked = clean_measures(receipt_rows, ["receipt_total"], "fail")
    return average_payment(checked, ["buyer_sex"])


def _condom_units(lines: DataFrame, key, category: str = CONDOM) -> DataFrame:
    picked = clean_measures(in_category(lines, category), ["quantity"], "fail")
    return sum_by(picked, [key], "quantity", "units")


def condom_units_by_year(lines: DataFrame, category: str = CONDOM) -> DataFrame:
    """Units per sale year."""
    return _condom_units(lines, "sale_year", category)


def condom_units_by_month(lines: DataFrame, category: str = CONDOM) -> DataFrame:
    """Units per calendar year and month (unpadded key), not month of year."""
    return _condom_units(lines, period_key("month").alias("year_month"), category)


def condom_units_by_weekday(lines: DataFrame, category: str = CONDOM) -> DataFrame:
    """Units per day-of-week flag."""
    return _condom_units(lines, "weekday_flag", category)


def condom_units_by_age(lines: DataFrame, category: str = CONDOM) -> DataFrame:
    """Units per buyer age band."""
    return _condom_units(lines, "buyer_age", category)


def condom_units_by_location(lines: DataFrame, category: str = CONDOM) -> DataFrame:
    """Units per location code; unlisted or misspelled stores pool under Bad Status."""
    return _condom_units(lines, location_code().alias("location_code"), category)


def condom_units_by_sex(lines: DataFrame, category: str = CONDOM) -> DataFrame:
    """Units per buyer sex code of each line."""
    return _condom_units(lines, "buyer_sex", category)


def condom_revenue_by_sex(lines: DataFrame, category: str = CONDOM) -> DataFrame:
    """Revenue (quantity x unit price, not the stored amount) per buyer sex."""
    picked = clean_measures(in_category(lines, category), ["quantity", "unit_price"], "fail")
    return sum_by(picked, ["buyer_sex"], F.col("quantity") * F.col("unit_price"), "revenue")


def alcohol_units_by_hour(lines: DataFrame, keywords=ALCOHOL_KEYWORDS) -> DataFrame:
    """Alcohol units per hour of day, pooled over all dates and stores."""
    picked = clean_measures(matching_keywords(lines, keywords), ["quantity"], "fail")
    return sum_by(picked, ["sale_hour"], "quantity", "units")


def alcohol_basket_lines(lines: DataFrame, keywords=ALCOHOL_KEYWORDS) -> DataFrame:
    """Every line of every receipt that holds an alcohol line."""
    return basket_lines(lines, keywords)


def items_bought_with_alcohol(baskets: DataFrame, keywords=ALCOHOL_KEYWORDS) -> DataFrame:
    """Units per non-alcohol (item, category) on alcohol baskets. A bad
    quantity on a non-alcohol line fails the job."""
    return co_purchased(baskets, keywords, or_fail("quantity", "unparseable quantity on a basket line"))


@dataclass(frozen=True)
class Report:
    """A report: how to compute it and how its text lines are laid out.

    ``source`` is ``"lines"`` or the name of the report it is computed from.
    ``sort_cols`` is the group key the text is ordered and sharded by.
    ``focused`` reports read only lines of the categories in
    :func:`focus_lines`, so they can run on that subset.
    """

    name: str
    compute: Callable[[DataFrame], DataFrame]
    key_cols: tuple[str, ...]
    value_cols: tuple[str, ...]
    sort_cols: tuple[str, ...]
    source: str = "lines"
    focused: bool = True


REPORTS: dict[str, Report] = {
    r.name: r
    for r in [
        Report("rice_ball_units_total", rice_ball_units_total, ("label",), ("units",), ("label",)),
        Report("rice_ball_units_by_item", rice_ball_units_by_item, ("item_name",), ("units",), ("item_name",)),
        Report("rice_ball_revenue_by_date", rice_ball_revenue_by_date, ("sale_date",), ("revenue",), ("sale_date",)),
        Report("new_item_units_by_item", new_item_units_by_item, ("item_name",), ("units",), ("item_name",)),
        Report("receipt_totals", receipt_totals, ("buyer_sex",), ("receipt_total",), ("receipt_id",), focused=False),
        Report(
            "avg_payment_by_sex", avg_payment_by_sex, ("buyer_sex",), ("avg_payment",), ("buyer_sex",), "receipt_totals", False
        ),
        Report("condom_units_by_year", condom_units_by_year, ("sale_year",), ("units",), ("sale_year",)),
        Report("condom_units_by_month", condom_units_by_month, ("year_month",), ("units",), ("year_month",)),
        Report("condom_units_by_weekday", condom_units_by_weekday, ("weekday_flag",), ("units",), ("weekday_flag",)),
        Report("condom_units_by_age", condom_units_by_age, ("buyer_age",), ("units",), ("buyer_age",)),
        Report("condom_units_by_location", condom_units_by_location, ("location_code",), ("units",), ("location_code",)),
        Report("condom_units_by_sex", condom_units_by_sex, ("buyer_sex",), ("units",), ("buyer_sex",)),
        Report("condom_revenue_by_sex", condom_revenue_by_sex, ("buyer_sex",), ("revenue",), ("buyer_sex",)),
        Report("alcohol_units_by_hour", alcohol_units_by_hour, ("sale_hour",), ("units",), ("sale_hour",)),
        Report(
            "alcohol_basket_lines",
            alcohol_basket_lines,
            ("receipt_id",),
            ("item_name", "quantity", "category_name"),
            ("receipt_id",),
            focused=False,
        ),
        Report(
            "items_bought_with_alcohol",
            items_bought_with_alcohol,
            ("units",),
            ("item_name", "category_name"),
            ("item_name", "category_name"),
            "alcohol_basket_lines",
            False,
        ),
    ]
}


def focus_lines(lines: DataFrame) -> DataFrame:
    """The lines any focused report reads: the rice-ball, new-item and condom
    categories and every alcohol category. A small share of all lines, so
    the focused reports can share one scan of the full table."""
    named = F.col("category_name").isin(RICE_BALL, NEW_ITEM, CONDOM)
    return lines.filter(named | F.coalesce(keyword_match("category_name", ALCOHOL_KEYWORDS), F.lit(False)))


def publish(report: Report, result: DataFrame, folder: str) -> DataFrame:
    """Keep ``result`` as a table in ``folder/table`` and write its text
    report to ``folder/text``; return the kept table."""
    kept = save_table(result, f"{folder}/table")
    write_report(kept, f"{folder}/text", list(report.key_cols), list(report.value_cols))
    return kept


def run_report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Compute report ``name`` (and the report it depends on) over the POS
    lines in ``tables_dir``, writing each to a fresh folder."""
    report = REPORTS[name]
    if report.source == "lines":
        source = read_pos_lines(spark, tables_dir)
    else:
        source = run_report(spark, tables_dir, report.source)
    return publish(report, report.compute(source), fresh_folder(spark, name))


def run_rice_ball_units_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``rice_ball_units_total`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "rice_ball_units_total")


def run_rice_ball_units_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``rice_ball_units_by_item`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "rice_ball_units_by_item")


def run_rice_ball_revenue_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``rice_ball_revenue_by_date`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "rice_ball_revenue_by_date")


def run_new_item_units_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``new_item_units_by_item`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "new_item_units_by_item")


def run_receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``receipt_totals`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "receipt_totals")


def run_avg_payment_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``avg_payment_by_sex`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "avg_payment_by_sex")


def run_condom_units_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``condom_units_by_year`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "condom_units_by_year")


def run_condom_units_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``condom_units_by_month`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "condom_units_by_month")


def run_condom_units_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``condom_units_by_weekday`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "condom_units_by_weekday")


def run_condom_units_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``condom_units_by_age`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "condom_units_by_age")


def run_condom_units_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``condom_units_by_location`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "condom_units_by_location")


def run_condom_units_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``condom_units_by_sex`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "condom_units_by_sex")


def run_condom_revenue_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``condom_revenue_by_sex`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "condom_revenue_by_sex")


def run_alcohol_units_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``alcohol_units_by_hour`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "alcohol_units_by_hour")


def run_alcohol_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``alcohol_basket_lines`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "alcohol_basket_lines")


def run_items_bought_with_alcohol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ``items_bought_with_alcohol`` over the POS lines in ``tables_dir``, kept as a table and written as text."""
    return run_report(spark, tables_dir, "items_bought_with_alcohol")
