"""Cutting lineage through the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from konbini.sources.workspace import fresh_folder, save_table


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    Later steps read the stored rows, so they neither repeat the work nor
    depend on an executor that may be lost, and Spark plans them by the true
    size of the files. (A checkpoint would keep the estimates of the plan that
    it cuts, which multiply from join to join in a loop.)
    """
    return save_table(df, fresh_folder(df.sparkSession, "step"))
