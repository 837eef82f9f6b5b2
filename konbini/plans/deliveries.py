"""What is missing from the delivered POS files, and what came too late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.functions import ascii_integer, field
from konbini.plans.ingest import checked_deliveries
from konbini.sources import fresh_folder, read_pos_drops, save_table


def _sale_day() -> Column:
    """The sale day in the path of a delivered file, ``drops/YYYY-MM-DD/...``; NULL if it has none."""
    return F.regexp_extract("drop_file", r"^drops/(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def missing_drop_days(drops: DataFrame) -> DataFrame:
    """Every unbroken run of days for which a store delivered no file.

    Days run from the first to the last sale day of all stores. The store is
    the start of the file name, up to its first underscore.
    """
    store = F.regexp_extract("drop_file", r"(?:^|/)([^/_]*)_[^/]*$", 1)
    days = drops.select(store.alias("store"), _sale_day().alias("day")).filter(F.col("day").isNotNull()).distinct()
    days = save_table(days, fresh_folder(drops.sparkSession, "delivered_days"))
    first, last = days.agg(F.min("day")).scalar(), days.agg(F.max("day")).scalar()
    # The day before the first one opens every store's calendar, so that a gap at its start shows as well.
    opened = days.unionByName(days.select("store").distinct().withColumn("day", F.date_sub(first, 1)))
    following = F.lead("day").over(Window.partitionBy("store").orderBy("day"))
    gaps = opened.withColumn("_next", F.coalesce(following, F.date_add(last, 1)))
    return gaps.filter(F.datediff("_next", "day") > 1).select(
        "store",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("_next", 1).alias("last_day"),
        (F.datediff("_next", "day") - 1).cast("bigint").alias("days"),
    )


def month_close_restatement(drops: DataFrame, close_days: int = 7) -> DataFrame:
    """Per sale month, the amount known when it was closed and the amount since.

    A month closes ``close_days`` days after its end. A file that first
    arrives then or later is late. Amounts are the stored line amounts of the
    lines that the ingest accepts, each delivered line once.
    """
    accepted = F.when(F.col("reason").isNull(), ascii_integer(field(F.col("_fields"), 16)))
    files = (
        checked_deliveries(drops)
        .groupBy("drop_file")
        .agg(F.min("received_at").alias("arrived"), F.coalesce(F.sum(accepted), F.lit(0)).alias("amount"))
        .withColumn("_month", F.trunc(_sale_day(), "month"))
        .filter(F.col("_month").isNotNull())
    )
    closed = F.date_add(F.add_months("_month", 1), close_days).cast("timestamp_ntz")
    late = F.col("arrived") >= closed
    return files.groupBy(F.date_format("_month", "yyyy-MM").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(late).alias("late_files"),
        F.sum(F.when(late, 0).otherwise(F.col("amount"))).alias("amount_at_close"),
        F.sum("amount").alias("amount"),
    )


def run_missing_drop_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days for which stores in ``tables_dir`` delivered no file."""
    return missing_drop_days(read_pos_drops(spark, tables_dir))


def run_month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late files in ``tables_dir`` change about closed months."""
    return month_close_restatement(read_pos_drops(spark, tables_dir))
