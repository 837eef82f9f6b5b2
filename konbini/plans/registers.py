"""POS lines beside the receipt heads that the registers wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.operators import line_digest
from konbini.schema import POS_COLUMN_NAMES
from konbini.sources import fresh_folder, read_pos_lines, read_receipt_heads, save_table


def _most_frequent(counts: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """``(key, alias)``: the value with the most lines for each key, the smallest on a tie."""
    order = Window.partitionBy(key).orderBy(F.col("lines").desc(), F.col(value))
    ranked = counts.withColumn("_place", F.row_number().over(order))
    return ranked.filter(F.col("_place") == 1).select(key, F.col(value).alias(alias))


def store_conformed_lines(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Every line with the code and the one name of its store.

    The code is that of the receipt's head. Without a head it is the code that
    lines with the same location mostly have, or NULL if there are none. The
    name is the location that the code's lines mostly have; without a code it
    is the line's own.

    Which location and code go together is counted first, per receipt and
    location, on the two columns it takes. The counts are a row per spelling
    and store. The lines then get the usual code of their location. Only
    receipts whose head has another code are looked up, so that the whole
    lines need not be shuffled to meet the heads of all receipts.
    """
    codes = heads.select("receipt_id", F.col("store_code").alias("_head_code"))
    spelled = lines.groupBy("receipt_id", "location").agg(F.count(F.lit(1)).alias("n"))
    headed = save_table(spelled.join(codes, "receipt_id"), fresh_folder(lines.sparkSession, "headed_receipts"))
    counts = headed.groupBy("location", "_head_code").agg(F.sum("n").alias("lines"))
    counts = save_table(counts, fresh_folder(lines.sparkSession, "store_spellings"))
    by_location = _most_frequent(counts, "location", "_head_code", "_usual_code")
    names = _most_frequent(counts, "_head_code", "location", "_name").withColumnRenamed("_head_code", "store_code")
    unusual = headed.join(by_location, "location", "left").where(~F.col("_head_code").eqNullSafe(F.col("_usual_code")))
    unusual = unusual.select(F.col("receipt_id").alias("_receipt"), F.col("location").alias("_at"), "_head_code")
    unusual = save_table(unusual, fresh_folder(lines.sparkSession, "unusual_receipts"))
    same_place = (F.col("receipt_id") == F.col("_receipt")) & F.col("location").eqNullSafe(F.col("_at"))
    return (
        lines.join(unusual, same_place, "left")
        .join(by_location, "location", "left")
        .withColumn("store_code", F.coalesce("_head_code", "_usual_code"))
        .join(names, "store_code", "left")
        .select(*POS_COLUMN_NAMES, "store_code", F.coalesce("_name", "location").alias("store_name"))
    )


def receipt_reconciliation(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Receipts whose lines don't agree with their head, with the first finding.

    The findings are ``no_head``, ``no_lines``, ``line_count`` and ``amount``.
    ``repeated_lines`` tells how many lines repeat another one in all columns,
    the usual reason for a wrong count. Equal lines are counted first, so a
    receipt with very many lines never reaches one task as such.
    """
    copies = lines.groupBy("receipt_id", line_digest().alias("line")).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("line_total").alias("amount")
    )
    found = copies.groupBy("receipt_id").agg(
        F.sum("copies").alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum("amount").alias("amount"),
    )
    noted = heads.select(
        "receipt_id", F.col("line_count").alias("head_lines"), F.col("amount").alias("head_amount"), F.lit(True).alias("_head")
    )
    finding = (
        F.when(F.col("_head").isNull(), "no_head")
        .when(F.col("lines").isNull(), "no_lines")
        .when(F.col("lines") != F.col("head_lines"), "line_count")
        .when(F.col("amount") != F.col("head_amount"), "amount")
    )
    both = found.join(noted, "receipt_id", "full").withColumn("finding", finding).filter(F.col("finding").isNotNull())
    zero = F.lit(0).cast("bigint")
    return both.select(
        "receipt_id",
        "finding",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("repeated_lines", zero).alias("repeated_lines"),
        "head_lines",
        F.coalesce("amount", zero).alias("amount"),
        "head_amount",
    )


def run_store_conformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The POS lines of ``tables_dir`` with their store's code and name."""
    return store_conformed_lines(read_pos_lines(spark, tables_dir), read_receipt_heads(spark, tables_dir))


def run_receipt_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts of ``tables_dir`` that don't agree with their heads."""
    return receipt_reconciliation(read_pos_lines(spark, tables_dir), read_receipt_heads(spark, tables_dir))
