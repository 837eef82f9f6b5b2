"""Loading delivered POS files into a curated lines table.

A delivered line is ``(drop_file, line_no)``; a file sent again repeats its
lines and must not be loaded twice. A line is accepted when, after
dropping trailing empty fields, at least 20 fields remain and the three
measures (fields 15-17) are plain ASCII integers; otherwise it goes to the
quarantine table with the reason ``short_row`` or ``bad_measure``.

Loading is restartable: every run anti-joins its candidate lines with the
keys already in the curated and quarantine tables, and writes through
Spark's job commit, so a run stopped part way leaves no visible partial
output and the rerun loads exactly the missing lines.

Both tables are partitioned by delivery month (from the ``YYYY-MM-DD``
folder in the file path), so a delivery is checked against its own months
only. Within a month the files cover separate ranges of delivered files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from konbini.functions import ascii_integer, field, fields_of
from konbini.schema import DROPS_SCHEMA, POS_COLUMN_NAMES, POS_SCHEMA
from konbini.sources import delivered_lines, fresh_folder, read_pos_drops, read_pos_lines, save_table
from konbini.sources.pos_text import pos_columns
from konbini.sources.workspace import path_exists

MIN_FIELDS = 20
LINE_KEY = ["drop_file", "line_no"]


def checked_deliveries(drops: DataFrame) -> DataFrame:
    """Each delivered line once, with its earliest arrival, split fields and
    rejection ``reason`` (NULL when accepted)."""
    lines = delivered_lines(drops).withColumn("_fields", fields_of("line"))
    f = F.col("_fields")
    measures_ok = ascii_integer(field(f, 14)).isNotNull() & ascii_integer(field(f, 15)).isNotNull() & ascii_integer(field(f, 16)).isNotNull()
    reason = F.when(F.size(f) < MIN_FIELDS, F.lit("short_row")).when(~measures_ok, F.lit("bad_measure"))
    return lines.withColumn("reason", reason)


def accepted(checked: DataFrame) -> DataFrame:
    """Accepted lines: key, earliest arrival and the 20 typed POS columns."""
    return checked.filter(F.col("reason").isNull()).select("drop_file", "line_no", "received_at", *pos_columns(F.col("_fields")))


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected lines: key, the line verbatim and the reason."""
    return checked.filter(F.col("reason").isNotNull()).select("drop_file", "line_no", "line", "reason")


CURATED_SCHEMA = StructType([DROPS_SCHEMA["drop_file"], DROPS_SCHEMA["line_no"], DROPS_SCHEMA["received_at"], *POS_SCHEMA.fields])
QUARANTINE_SCHEMA = StructType(
    [DROPS_SCHEMA["drop_file"], DROPS_SCHEMA["line_no"], DROPS_SCHEMA["line"], StructField("reason", StringType(), True)]
)


MONTH_COLUMN = "drop_month"
UNKNOWN_MONTH = "unknown"
# The delivery month in a file path: from its first YYYY-MM-DD segment.
DAY_PATTERN = r"(\d{4}-\d{2})-\d{2}"


def drop_month() -> Column:
    """The delivery month (``YYYY-MM``) of a line, from its file path."""
    month = F.regexp_extract("drop_file", DAY_PATTERN, 1)
    return F.when(month != "", month).otherwise(F.lit(UNKNOWN_MONTH))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A loaded-lines table folder with ``schema`` (its partition column
    dropped), empty if it does not exist yet."""
    return read_partitioned(spark, path, schema).drop(MONTH_COLUMN)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """A loaded-lines table with its ``drop_month`` partition column."""
    full = StructType([*schema.fields, StructField(MONTH_COLUMN, StringType(), True)])
    if path_exists(spark, path):
        return spark.read.schema(full).parquet(path)
    return spark.createDataFrame([], full)


def loaded_keys_of(loaded: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The loaded ``(drop_file, line_no)`` keys that new ``deliveries`` can match.

    Only the delivery months of the new files are read; the calendar bounds
    their number. The join on the keys does the rest.
    """
    months = [row[0] for row in deliveries.select(drop_month()).distinct().collect()]
    return loaded.filter(F.col(MONTH_COLUMN).isin(months)).select(*LINE_KEY)


def write_by_month(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write loaded lines partitioned by delivery month.

    The lines are range-partitioned by month and file, so each task writes
    few months and the files of a month cover separate ranges of delivered
    files, which their Parquet statistics tell apart.
    """
    dated = df.withColumn(MONTH_COLUMN, drop_month()).repartitionByRange(MONTH_COLUMN, *LINE_KEY)
    dated.sortWithinPartitions(MONTH_COLUMN, *LINE_KEY).write.mode(mode).partitionBy(MONTH_COLUMN).parquet(path)


def ingest_drops(spark: SparkSession, drops: DataFrame, curated_path: str, quarantine_path: str, staging_root: str) -> dict[str, int]:
    """Load delivered lines not loaded before into ``curated_path`` and
    ``quarantine_path`` (both appended), and return the counts added.

    The new lines are validated once and kept in a new folder under
    ``staging_root``; both appends read that table, so the delivered text is
    scanned and de-duplicated a single time.
    """
    staging_path = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    loaded = loaded_keys_of(read_partitioned(spark, curated_path, CURATED_SCHEMA), drops).unionByName(
        loaded_keys_of(read_partitioned(spark, quarantine_path, QUARANTINE_SCHEMA), drops)
    )
    new = checked_deliveries(drops).join(loaded, LINE_KEY, "left_anti")
    staged = save_table(new.select("drop_file", "line_no", "received_at", "line", "_fields", "reason"), staging_path)
    write_by_month(accepted(staged), curated_path)
    write_by_month(rejected(staged), quarantine_path)
    counts = staged.groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    return {("accepted" if r["ok"] else "rejected"): r["count"] for r in counts}


def _ingested(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Ingest the delivered files into fresh curated and quarantine tables."""
    folder = fresh_folder(spark, "drop_ingest")
    ingest_drops(spark, read_pos_drops(spark, tables_dir), f"{folder}/curated", f"{folder}/quarantine", f"{folder}/staging")
    return f"{folder}/curated", f"{folder}/quarantine"


def run_drop_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated lines loaded from the delivered files."""
    curated, _ = _ingested(spark, tables_dir)
    return read_table(spark, curated, CURATED_SCHEMA)


def run_drop_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines the ingest rejects, with the reason."""
    _, quarantine = _ingested(spark, tables_dir)
    return read_table(spark, quarantine, QUARANTINE_SCHEMA)


def redeliveries(drops: DataFrame) -> DataFrame:
    """Files delivered more than once: deliveries, first and last arrival,
    and distinct line numbers over all deliveries."""
    per_delivery = drops.groupBy("drop_file", "received_at").agg(F.count(F.lit(1)).alias("_rows"))
    deliveries = per_delivery.groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    line_numbers = drops.groupBy("drop_file", "line_no").agg(F.count(F.lit(1)).alias("_rows"))
    lines = line_numbers.groupBy("drop_file").agg(F.count(F.lit(1)).alias("lines"))
    repeated = deliveries.filter(F.col("deliveries") >= 2)
    return repeated.join(lines, "drop_file").select("drop_file", "deliveries", "first_received_at", "last_received_at", "lines")


def run_drop_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files of ``tables_dir`` that arrived more than once."""
    return redeliveries(read_pos_drops(spark, tables_dir))


def late_files(drops: DataFrame, max_delay_hours: int = 168) -> DataFrame:
    """Files whose first arrival came more than ``max_delay_hours`` after the
    end of their sale day (the ``drops/YYYY-MM-DD`` segment of the path).
    Both times are wall-clock times without a zone."""
    first = drops.groupBy("drop_file").agg(F.min("received_at").alias("first_received_at"))
    sale_day = F.to_date(F.regexp_extract("drop_file", r"drops/(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    end_of_day = F.date_add(sale_day, 1).cast("timestamp_ntz")
    with_delay = first.select(
        "drop_file",
        sale_day.alias("sale_day"),
        "first_received_at",
        F.floor(F.timestamp_diff("SECOND", end_of_day, F.col("first_received_at")) / 3600).cast("bigint").alias("delay_hours"),
    )
    return with_delay.filter(F.col("delay_hours") > max_delay_hours)


def run_late_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files of ``tables_dir`` that first arrived over a week late."""
    return late_files(read_pos_drops(spark, tables_dir))


MERGED_COLUMNS = ["drop_file", "line_no", *POS_COLUMN_NAMES]


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, delivered_path: str) -> None:
    """Upsert accepted delivered lines into the delivered part of the
    curated table, keyed by ``(drop_file, line_no)``; lines already there
    are left alone, so a rerun (or a rerun after a stop) adds nothing."""
    existing = loaded_keys_of(read_partitioned(spark, delivered_path, CURATED_SCHEMA), deliveries)
    new = accepted(checked_deliveries(deliveries)).join(existing, LINE_KEY, "left_anti")
    write_by_month(new, delivered_path)


def curated_view(base: DataFrame, delivered: DataFrame) -> DataFrame:
    """The curated table: the existing lines (no delivery key) and the
    merged delivered lines."""
    old = base.select(F.lit(None).cast("string").alias("drop_file"), F.lit(None).cast("bigint").alias("line_no"), *POS_COLUMN_NAMES)
    return old.unionByName(delivered.select(*MERGED_COLUMNS))


def run_curated_lines_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered files into the curated lines: every existing line
    and every accepted delivered line once."""
    delivered_path = f"{fresh_folder(spark, 'curated_lines_merge')}/delivered"
    merge_deliveries(spark, read_pos_drops(spark, tables_dir), delivered_path)
    delivered = read_table(spark, delivered_path, CURATED_SCHEMA)
    return curated_view(read_pos_lines(spark, tables_dir), delivered)
