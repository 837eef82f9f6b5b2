"""Command line: run the reports and loads with spark-submit.

    spark-submit --py-files konbini.zip konbini/cli.py all-reports --input POS_PATH --output ROOT [--format parquet|text]
    spark-submit --py-files konbini.zip konbini/cli.py report NAME --input POS_PATH --output DIR [--format parquet|text]
    spark-submit --py-files konbini.zip konbini/cli.py ingest --drops DROPS_PATH --curated DIR --quarantine DIR --staging DIR

(or ``python -m konbini ...`` with a local Spark). The cluster settings,
including ``spark.checkpoint.dir``, come from spark-submit.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from konbini.plans.all_reports import run_all_reports
from konbini.plans.ingest import ingest_drops
from konbini.plans.reports import REPORTS
from konbini.schema import DROPS_SCHEMA, POS_SCHEMA
from konbini.sources import read_pos_text, save_table, write_report


# Receipt totals read only the first 17 fields, so text lines need no more.
RECEIPT_REPORTS = ("receipt_totals", "avg_payment_by_sex")


def _lines(spark: SparkSession, path: str, fmt: str, report: str):
    if fmt == "text":
        return read_pos_text(spark, path, min_fields=17 if report in RECEIPT_REPORTS else 20)
    return spark.read.schema(POS_SCHEMA).parquet(path)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the command on a Spark session, return 0."""
    parser = argparse.ArgumentParser(prog="konbini", description="Point-of-sale sales reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    every = sub.add_parser("all-reports", help="write all sixteen reports")
    every.add_argument("--input", required=True)
    every.add_argument("--output", required=True)
    every.add_argument("--format", choices=["parquet", "text"], default="parquet")

    one = sub.add_parser("report", help="write one report (and the report it depends on)")
    one.add_argument("name", choices=sorted(REPORTS))
    one.add_argument("--input", required=True)
    one.add_argument("--output", required=True)
    one.add_argument("--format", choices=["parquet", "text"], default="parquet")

    load = sub.add_parser("ingest", help="load delivered POS lines into curated and quarantine tables")
    load.add_argument("--drops", required=True, help="Parquet table of delivered lines")
    load.add_argument("--curated", required=True)
    load.add_argument("--quarantine", required=True)
    load.add_argument("--staging", required=True, help="folder under which each run keeps its validated lines")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"konbini {args.command}").getOrCreate()
    if args.command == "all-reports":
        counts = run_all_reports(spark, args.input, args.output, args.format).collect()
        print(json.dumps({r.report: r.lines for r in counts}, ensure_ascii=False))
    elif args.command == "report":
        report = REPORTS[args.name]
        source = _lines(spark, args.input, args.format, args.name)
        if report.source != "lines":
            first = REPORTS[report.source]
            source = save_table(first.compute(source), f"{args.output.rstrip('/')}/_tables/{first.name}")
        result = save_table(report.compute(source), f"{args.output.rstrip('/')}/_tables/{report.name}")
        write_report(result, f"{args.output.rstrip('/')}/{report.name}", list(report.key_cols), list(report.value_cols))
    else:
        drops = spark.read.schema(DROPS_SCHEMA).parquet(args.drops)
        print(json.dumps(ingest_drops(spark, drops, args.curated, args.quarantine, args.staging)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
