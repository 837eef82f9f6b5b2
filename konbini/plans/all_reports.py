"""One run that writes all sixteen reports, each to its own folder.

Layout under the output root::

    <root>/<report>/          the text report (key TAB value lines)
    <root>/_tables/<report>/  the typed result the text was written from

The twelve single-category reports read a focus table of their categories
lines, written once. Each report is written with Spark's overwrite mode and job commit: a report
stopped part way leaves no data files visible in its folder, and any rerun
replaces the folder, so every folder ends with exactly one copy of its
lines. Second-stage reports read the typed table of the report they depend
on, so a NULL buyer sex stays NULL rather than turning into an empty
string. A failed report fails the run after the other reports have been
attempted, naming every failure.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from konbini.plans.reports import REPORTS, Report, focus_lines
from konbini.schema import POS_SCHEMA
from konbini.sources import fresh_folder, read_pos_lines, read_pos_text, save_table, write_report


class ReportRunError(RuntimeError):
    """One or more reports of a run failed."""


def _write(report: Report, source: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Write a report; return its typed table and the lines written, counted on the way."""
    kept = save_table(report.compute(source), f"{root}/_tables/{report.name}")
    written = Observation()
    counted = kept.observe(written, F.count(F.lit(1)).alias("lines"))
    write_report(counted, f"{root}/{report.name}", list(report.key_cols), list(report.value_cols))
    return kept, written.get["lines"]


def _message(exc: BaseException) -> str:
    text = str(exc)
    return text.splitlines()[0] if text else type(exc).__name__


def write_all_reports(
    spark: SparkSession, lines: DataFrame, output_root: str, parallelism: int = 4, receipt_lines: DataFrame | None = None
) -> DataFrame:
    """Write every report computed from ``lines`` under ``output_root`` and
    return (report, lines written) per report. ``receipt_lines``, when
    given, feeds the receipt totals instead (text input parsed with the 17
    fields those totals need).

    The full table is scanned four times: once into the focus table that
    the twelve single-category reports read, once for the receipt
    totals and twice for the alcohol baskets. Independent reports are submitted
    concurrently (``parallelism`` Spark jobs at a time) so small reports do
    not leave the cluster idle.
    """
    root = output_root.rstrip("/")
    focus = save_table(focus_lines(lines), f"{root}/_tables/_focus_lines")
    kept: dict[str, DataFrame] = {}
    written: dict[str, int] = {}
    failures: dict[str, str] = {}

    def attempt(report: Report) -> None:
        if report.source == "lines":
            if report.focused:
                source = focus
            elif report.name == "receipt_totals" and receipt_lines is not None:
                source = receipt_lines
            else:
                source = lines
        elif report.source in kept:
            source = kept[report.source]
        else:
            failures[report.name] = f"its input report {report.source} failed"
            return
        try:
            kept[report.name], written[report.name] = _write(report, source, root)
        except Exception as exc:
            failures[report.name] = _message(exc)

    first = [r for r in REPORTS.values() if r.source == "lines"]
    second = [r for r in REPORTS.values() if r.source != "lines"]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(attempt, first))
        list(pool.map(attempt, second))
    if failures:
        detail = "; ".join(f"{n}: {m}" for n, m in failures.items())
        raise ReportRunError(f"{len(failures)} report(s) failed: {detail}")
    return spark.createDataFrame([(name, written[name]) for name in REPORTS], "report string, lines bigint")


def run_all_reports(spark: SparkSession, input_path: str, output_root: str, input_format: str = "parquet") -> DataFrame:
    """Read POS lines from ``input_path`` (a Parquet table or headerless POS
    text) and write all reports under ``output_root``."""
    if input_format == "parquet":
        lines = spark.read.schema(POS_SCHEMA).parquet(input_path)
    elif input_format == "text":
        lines = read_pos_text(spark, input_path)
        receipt_lines = read_pos_text(spark, input_path, min_fields=17)
        return write_all_reports(spark, lines, output_root, receipt_lines=receipt_lines)
    else:
        raise ValueError(f"input_format must be 'parquet' or 'text', not {input_format!r}")
    return write_all_reports(spark, lines, output_root)


def run_all_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports over the POS lines of ``tables_dir``, written to a fresh
    folder under the session's shared work location."""
    return write_all_reports(spark, read_pos_lines(spark, tables_dir), fresh_folder(spark, "all_reports"))
