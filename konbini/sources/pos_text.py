"""Headerless, unquoted POS text: parsing lines into the 20 typed columns.

The text layout has no quoting: a comma inside a product name shifts every
later field, extra fields are ignored and a header line is ordinary data.
Trailing empty fields are dropped before fields are counted, so an empty
category name makes a line short.

Parsing is a pure projection (``split`` + ``get`` + a guarded cast), so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.functions import ascii_integer, field, fields_of
from konbini.schema import MEASURE_COLUMNS, POS_COLUMN_NAMES

SHORT_ROW_POLICIES = ("fail", "drop")


def pos_columns(fields: Column, measures_as_text: bool = False) -> list[Column]:
    """The 20 POS columns taken by position from split ``fields``.

    Text fields stay verbatim (a byte-order mark stays in ``location``).
    Measures become 64-bit integers where their field is a plain ASCII
    integer and NULL otherwise; with ``measures_as_text`` they stay text.
    """
    cols = []
    for i, name in enumerate(POS_COLUMN_NAMES):
        value = field(fields, i)
        if name in MEASURE_COLUMNS and not measures_as_text:
            value = ascii_integer(value)
        cols.append(value.alias(name))
    return cols


def split_lines(df: DataFrame, line_col: str = "line", short_rows: str = "drop", min_fields: int = 20) -> DataFrame:
    """Add ``_fields`` (the split line) and apply the short-row policy.

    ``drop`` removes lines with fewer than ``min_fields`` fields; ``fail``
    stops the job on the first such line. The check is a filter, so the
    optimizer keeps it whatever columns are used later.
    """
    if short_rows not in SHORT_ROW_POLICIES:
        raise ValueError(f"short_rows must be one of {SHORT_ROW_POLICIES}, not {short_rows!r}")
    split = df.withColumn("_fields", fields_of(line_col))
    long_enough = F.size("_fields") >= min_fields
    if short_rows == "drop":
        return split.filter(long_enough)
    message = f"POS text line with fewer than {min_fields} fields"
    return split.filter(F.when(long_enough, F.lit(True)).otherwise(F.raise_error(F.lit(message))))


def parse_pos_text(
    df: DataFrame,
    line_col: str = "line",
    short_rows: str = "drop",
    min_fields: int = 20,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse a DataFrame of text lines into the 20 typed POS columns.

    ``keep`` names input columns carried in front of the POS columns, for
    example the delivered file and line number.
    """
    split = split_lines(df, line_col, short_rows, min_fields)
    return split.select(*keep, *pos_columns(F.col("_fields")))


def read_pos_text(spark: SparkSession, path: str, short_rows: str = "fail", min_fields: int = 20) -> DataFrame:
    """Load POS text files (local, HDFS or object store) into typed POS lines.

    Uses ``read.text`` rather than the CSV reader, which would honour quotes
    and turn empty fields into NULL.
    """
    return parse_pos_text(spark.read.text(path), "value", short_rows, min_fields)


def pos_text_lines(lines: DataFrame) -> DataFrame:
    """Typed POS lines in the delivery text form: the 20 columns joined by
    commas with no quoting, NULL written as an empty field (column ``value``)."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in POS_COLUMN_NAMES]
    return lines.select(F.concat_ws(",", *fields).alias("value"))


def write_pos_text(lines: DataFrame, path: str) -> None:
    """Write typed POS lines as headerless POS text files, replacing ``path``."""
    pos_text_lines(lines).write.mode("overwrite").text(path)


def delivered_lines(drops: DataFrame) -> DataFrame:
    """One row per delivered line ``(drop_file, line_no)``.

    A file delivered again repeats its lines; each line is kept once, with
    ``received_at`` its earliest arrival. The text is part of the key, which
    keeps this a hash aggregate, combined map-side, with filters on the text
    below the shuffle.
    """
    first = drops.groupBy("drop_file", "line_no", "line").agg(F.min("received_at").alias("received_at"))
    return first.select("drop_file", "line_no", "received_at", "line")
