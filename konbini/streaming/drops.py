"""Continuous ingest of delivered POS lines with validation and quarantine.

The stream is any streaming DataFrame of delivered lines (``drop_file``,
``line_no``, ``received_at``, ``line``), read in arrival order, for example
a file source over a landing folder. Each micro-batch:

1. keeps each delivered line once, with its earliest arrival in the batch;
2. drops lines already loaded by an earlier batch (anti-join on
   ``(drop_file, line_no)`` with the curated and quarantine tables,
   restricted to earlier batches and to the delivery months of this batch);
3. writes accepted lines to ``curated/batch_id=N`` and rejected lines to
   ``quarantine/batch_id=N``;
4. writes the batch's part of each live report to ``batch_id=N`` of that
   report's folder.

Spark's checkpoint records which input each batch covered, and a batch is
replayed with the same input after a failure. Step 2 only looks at earlier
batches; steps 3 and 4 skip a folder whose write was committed (it holds
``_SUCCESS``) and replace one that was not. So a restart at any point neither
loses nor doubles a line, in the tables or in a report.

A trigger takes all that has arrived; ``maxFilesPerTrigger`` or
``maxBytesPerTrigger`` on the source bounds the first batch over a backlog.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from konbini.plans.ingest import (
    CURATED_SCHEMA,
    LINE_KEY,
    MONTH_COLUMN,
    QUARANTINE_SCHEMA,
    accepted,
    checked_deliveries,
    loaded_keys_of,
    rejected,
    write_by_month,
)
from konbini.sources.workspace import fresh_folder, path_exists, save_table
from konbini.streaming.reports import LiveReport

BATCH_COLUMN = "batch_id"


def _with_batch(schema: StructType) -> StructType:
    partitions = [StructField(BATCH_COLUMN, LongType(), True), StructField(MONTH_COLUMN, StringType(), True)]
    return StructType([*schema.fields, *partitions])


CURATED_BATCH_SCHEMA = _with_batch(CURATED_SCHEMA)
QUARANTINE_BATCH_SCHEMA = _with_batch(QUARANTINE_SCHEMA)


def _keys_before(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    return table.filter(F.col(BATCH_COLUMN) < batch_id)


def load_batch(
    batch: DataFrame,
    batch_id: int,
    curated_path: str,
    quarantine_path: str,
    reports: Mapping[str, LiveReport] | None = None,
) -> None:
    """Validate one micro-batch of delivered lines, write it to the batch's own
    partitions of the curated and quarantine tables, and add it to the
    ``reports``, given by the folder of each."""
    spark = batch.sparkSession

    def missing(path: str) -> str | None:
        folder = f"{path}/{BATCH_COLUMN}={batch_id}"
        return None if path_exists(spark, f"{folder}/_SUCCESS") else folder

    curated, quarantine = missing(curated_path), missing(quarantine_path)
    if curated or quarantine:
        loaded = [
            loaded_keys_of(_keys_before(spark, path, schema, batch_id), batch)
            for path, schema in ((curated_path, CURATED_BATCH_SCHEMA), (quarantine_path, QUARANTINE_BATCH_SCHEMA))
        ]
        new = checked_deliveries(batch).join(loaded[0].unionByName(loaded[1]), LINE_KEY, "left_anti")
        checked = save_table(new, fresh_folder(spark, "checked_batch"))
        if curated:
            write_by_month(accepted(checked), curated, "overwrite")
        if quarantine:
            write_by_month(rejected(checked), quarantine, "overwrite")
    for path, report in (reports or {}).items():
        if folder := missing(path):
            lines = spark.read.schema(CURATED_BATCH_SCHEMA).parquet(curated_path).filter(F.col(BATCH_COLUMN) == batch_id)
            report.partial(lines).write.mode("overwrite").parquet(folder)


def start_ingest(
    drops_stream: DataFrame,
    curated_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    reports: Mapping[str, LiveReport] | None = None,
) -> StreamingQuery:
    """Start the ingest stream, which also keeps ``reports`` current. With ``available_now`` it processes what has
    arrived and stops; otherwise it triggers every ``processing_time``."""
    writer = (
        drops_stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, curated_path, quarantine_path, reports))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    """The curated lines loaded so far (partition columns dropped)."""
    return spark.read.schema(CURATED_BATCH_SCHEMA).parquet(curated_path).drop(BATCH_COLUMN, MONTH_COLUMN)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected lines so far (partition columns dropped)."""
    return spark.read.schema(QUARANTINE_BATCH_SCHEMA).parquet(quarantine_path).drop(BATCH_COLUMN, MONTH_COLUMN)
