"""Queries that apply one line operator to the POS lines.

They return lazy DataFrames: the filter or projection runs inside the scan
stage (filters reach the Parquet reader as pushed predicates) and nothing
is shuffled except by ``sum_by``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.operators import (
    excluding_keywords,
    in_category,
    matching_keywords,
    sum_by,
    with_location_code,
    with_period,
    with_revenue,
)
from konbini.schema import ALCOHOL_KEYWORDS, RICE_BALL
from konbini.sources import read_pos_lines


def run_filter_category(spark: SparkSession, tables_dir: str, name: str = RICE_BALL) -> DataFrame:
    """POS lines whose category name equals ``name`` exactly."""
    return in_category(read_pos_lines(spark, tables_dir), name)


def run_filter_category_keywords(
    spark: SparkSession, tables_dir: str, keywords: Iterable[str] = ALCOHOL_KEYWORDS
) -> DataFrame:
    """POS lines whose category name contains any keyword."""
    return matching_keywords(read_pos_lines(spark, tables_dir), keywords)


def run_exclude_category_keywords(
    spark: SparkSession, tables_dir: str, keywords: Iterable[str] = ALCOHOL_KEYWORDS
) -> DataFrame:
    """POS lines whose category name contains none of the keywords."""
    return excluding_keywords(read_pos_lines(spark, tables_dir), keywords)


def run_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with revenue = quantity x unit price beside its stored amount."""
    lines = with_revenue(read_pos_lines(spark, tables_dir))
    return lines.select("receipt_id", "item_name", "category_name", "quantity", "unit_price", "line_total", "revenue")


def run_period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's raw date fields with its year-month and date keys."""
    lines = read_pos_lines(spark, tables_dir).transform(with_period, "month", "year_month")
    lines = lines.transform(with_period, "date", "sale_date")
    return lines.select("sale_year", "sale_month", "sale_day", "year_month", "sale_date")


def run_location_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's location and its location code."""
    lines = with_location_code(read_pos_lines(spark, tables_dir))
    return lines.select("receipt_id", "location", "location_code")


def run_sum_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units by category name and buyer sex."""
    return sum_by(read_pos_lines(spark, tables_dir), ["category_name", "buyer_sex"], F.col("quantity"), "units")
