"""Readers for the Parquet tables the reports run on.

``tables_dir`` is a folder (local, HDFS or object store) holding
``pos_lines.parquet``, ``pos_drops.parquet``, ``report_files.parquet``,
``receipt_heads.parquet`` and ``priced_sales.parquet``.
Each reader passes the fixed schema so Spark never infers it, and returns a
lazy DataFrame: filters and column selections made later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from konbini.schema import DROPS_SCHEMA, HEADS_SCHEMA, POS_SCHEMA, PRICED_SALES_SCHEMA, REPORT_FILES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed POS receipt lines with the 20-column schema."""
    return spark.read.schema(POS_SCHEMA).parquet(table_path(tables_dir, "pos_lines"))


def read_pos_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of delivered POS files, one row per line as received."""
    return spark.read.schema(DROPS_SCHEMA).parquet(table_path(tables_dir, "pos_drops"))


def read_report_files(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Text lines of stored result files, optionally of one report kind only."""
    df = spark.read.schema(REPORT_FILES_SCHEMA).parquet(table_path(tables_dir, "report_files"))
    return df if report is None else df.filter(df.report == report)


def read_receipt_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per receipt as the register closed it."""
    return spark.read.schema(HEADS_SCHEMA).parquet(table_path(tables_dir, "receipt_heads"))


def read_priced_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines of a year with price revisions."""
    return spark.read.schema(PRICED_SALES_SCHEMA).parquet(table_path(tables_dir, "priced_sales"))
