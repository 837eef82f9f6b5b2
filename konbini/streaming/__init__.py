"""Structured Streaming: continuous ingest of delivered POS files, reports
kept current as the files arrive, and alerts for stores that fall silent."""

from konbini.streaming.drops import load_batch, read_curated, read_quarantine, start_ingest
from konbini.streaming.reports import STREAM_REPORTS, LiveReport, current_report

__all__ = [
    "STREAM_REPORTS",
    "LiveReport",
    "current_report",
    "load_batch",
    "read_curated",
    "read_quarantine",
    "start_ingest",
]
