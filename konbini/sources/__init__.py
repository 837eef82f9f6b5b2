"""Sources and sinks: the Parquet tables, POS text, and text reports."""

from konbini.sources.pos_text import (
    delivered_lines,
    parse_pos_text,
    pos_text_lines,
    read_pos_text,
    split_lines,
    write_pos_text,
)
from konbini.sources.report_text import (
    parse_basket_lines,
    parse_receipt_totals,
    read_basket_report,
    read_receipt_totals_report,
    read_report,
    read_report_lines,
    read_sharded_report,
    report_lines,
    shard_report,
    write_report,
    write_sharded_report,
)
from konbini.sources.tables import read_pos_drops, read_pos_lines, read_priced_sales, read_receipt_heads, read_report_files
from konbini.sources.workspace import fresh_folder, save_table, work_root

__all__ = [
    "delivered_lines",
    "fresh_folder",
    "parse_basket_lines",
    "parse_pos_text",
    "parse_receipt_totals",
    "pos_text_lines",
    "read_basket_report",
    "read_pos_drops",
    "read_pos_lines",
    "read_pos_text",
    "read_priced_sales",
    "read_receipt_heads",
    "read_receipt_totals_report",
    "read_report",
    "read_report_files",
    "read_report_lines",
    "read_sharded_report",
    "report_lines",
    "save_table",
    "shard_report",
    "split_lines",
    "work_root",
    "write_pos_text",
    "write_report",
    "write_sharded_report",
]
