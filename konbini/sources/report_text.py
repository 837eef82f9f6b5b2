"""Text reports: ``key<TAB>value`` lines, written and read back.

A report line packs the key columns, joined by commas, then one TAB, then
the value columns joined by commas. Nothing is quoted or escaped and NULL is
written as an empty field, so a stored report can feed a later job.

Spark's CSV writer would trim blanks and add quotes, hence ``write.text``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.functions import ascii_integer, text_or_empty
from konbini.sources.workspace import create_empty_file, list_files


def report_lines(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """The report text of ``df``: one ``value`` line per row."""
    key = F.concat_ws(",", *[text_or_empty(c) for c in key_cols])
    value = F.concat_ws(",", *[text_or_empty(c) for c in value_cols])
    return df.select(F.concat(key, F.lit("\t"), value).alias("value"))


def write_report(df: DataFrame, path: str, key_cols: list[str], value_cols: list[str]) -> None:
    """Write ``df`` as a text report to ``path``, replacing earlier output.

    Write and delete errors propagate as exceptions.
    """
    report_lines(df, key_cols, value_cols).write.mode("overwrite").text(path)


def shard_report(df: DataFrame, sort_cols: list[str], shards: int = 8) -> DataFrame:
    """Lay ``df`` out in ``shards`` partitions: each key in one partition, and
    keys in ascending byte order within a partition.

    The sort key is the group key, which need not be the first printed field.
    """
    return df.repartition(shards, *sort_cols).sortWithinPartitions(*sort_cols)


_PART = re.compile(r"^part-(\d+)")


def write_sharded_report(
    df: DataFrame, path: str, key_cols: list[str], value_cols: list[str], sort_cols: list[str] | None = None, shards: int = 8
) -> None:
    """Write a report as exactly ``shards`` part files, ``part-00000`` on.

    Spark writes no file for an empty partition, so missing shards are
    created empty afterwards, inside the folder this call just wrote.
    """
    laid_out = shard_report(df, sort_cols or key_cols, shards)
    report_lines(laid_out, key_cols, value_cols).write.mode("overwrite").text(path)
    spark = df.sparkSession
    present = {int(m.group(1)) for m in (_PART.match(n) for n in list_files(spark, path)) if m}
    tag = uuid.uuid4().hex
    for shard in sorted(set(range(shards)) - present):
        create_empty_file(spark, f"{path}/part-{shard:05d}-{tag}-c000.txt")


def read_sharded_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a sharded report: shard number, 1-based position, line.

    The shard is the part number of the file. The position is that of the
    line in its file: the splits of a file are ordered by their start, and
    ids grow with the lines within a split.
    """
    lines = spark.read.text(path).select(
        F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("shard"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    position = F.row_number().over(Window.partitionBy("shard").orderBy("_start", "_id"))
    return lines.select("shard", position.cast("bigint").alias("position"), "line")


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines of a text report folder, as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_receipt_totals(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``buyer_sex<TAB>receipt_total`` lines.

    ``buyer_sex`` is the text before the first TAB (the whole line if there
    is none). ``receipt_total`` is the text up to the next TAB as a 64-bit
    integer, NULL when it is not a plain ASCII integer or there is no TAB.
    """
    line = F.col(line_col)
    parts = F.split(line, "\t", -1)
    total = F.when(F.size(parts) > 1, ascii_integer(F.get(parts, 1)))
    return df.select(*keep, F.substring_index(line, "\t", 1).alias("buyer_sex"), total.alias("receipt_total"))


def parse_basket_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``receipt_id<TAB>item_name,quantity,category_name`` lines.

    Text stays verbatim; a missing field is NULL and further fields are
    ignored. ``quantity`` is NULL unless it is a plain ASCII integer.
    """
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    rest = F.when(tab > 0, F.substring(line, tab + 1, 1 << 30))
    fields = F.split(rest, ",", -1)
    return df.select(
        *keep,
        F.substring_index(line, "\t", 1).alias("receipt_id"),
        F.get(fields, 0).alias("item_name"),
        ascii_integer(F.get(fields, 1)).alias("quantity"),
        F.get(fields, 2).alias("category_name"),
    )


def read_report(
    spark: SparkSession, path: str, key_fields: list[tuple[str, str]], value_fields: list[tuple[str, str]]
) -> DataFrame:
    """Read any stored ``key<TAB>value`` report back as typed columns.

    The key and the value are each split at commas into the named fields;
    ``bigint`` fields are parsed as plain ASCII integers (NULL otherwise),
    other fields stay verbatim text. Missing fields are NULL.
    """
    line = F.col("value")
    tab = F.instr(line, "\t")
    key = F.split(F.substring_index(line, "\t", 1), ",", -1)
    value = F.split(F.when(tab > 0, F.substring(line, tab + 1, 1 << 30)), ",", -1)

    def typed(parts, fields):
        out = []
        for i, (name, kind) in enumerate(fields):
            raw = F.get(parts, i)
            out.append((ascii_integer(raw) if kind == "bigint" else raw).alias(name))
        return out

    return spark.read.text(path).select(*typed(key, key_fields), *typed(value, value_fields))


def read_receipt_totals_report(spark: SparkSession, path: str) -> DataFrame:
    """A stored ``buyer_sex<TAB>receipt_total`` report folder as typed columns."""
    return parse_receipt_totals(read_report_lines(spark, path))


def read_basket_report(spark: SparkSession, path: str) -> DataFrame:
    """A stored basket-line report folder as typed columns."""
    return parse_basket_lines(read_report_lines(spark, path))
