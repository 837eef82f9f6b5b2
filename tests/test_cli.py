"""The command line."""

from __future__ import annotations

import os

from konbini import cli


def test_cli_report_and_all_reports(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001/pos_lines.parquet"
    assert cli.main(["report", "items_bought_with_alcohol", "--input", path, "--output", f"{scratch}/one"]) == 0
    assert any(f.startswith("part-") for f in os.listdir(f"{scratch}/one/items_bought_with_alcohol"))
    assert cli.main(["all-reports", "--input", path, "--output", f"{scratch}/all"]) == 0
    assert len([d for d in os.listdir(f"{scratch}/all") if not d.startswith("_")]) == 16


def test_cli_ingest_twice_adds_nothing_the_second_time(spark, data_dir, scratch, capsys):
    import json

    args = ["ingest", "--drops", f"{data_dir}/sf0.001/pos_drops.parquet", "--curated", f"{scratch}/curated",
            "--quarantine", f"{scratch}/quarantine", "--staging", f"{scratch}/staging"]
    assert cli.main(args) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first.get("accepted", 0) > 0 and first.get("rejected", 0) > 0
    assert cli.main(args) == 0
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert second == {}
