"""The all-reports run: one folder per report, reruns leave one copy."""

from __future__ import annotations

import os

import pytest

from konbini.plans import all_reports, reports
from konbini.plans import result_sql


def test_failed_report_fails_the_run(spark, scratch):
    text = f"{scratch}/pos.txt"
    # A made-up POS line whose condom quantity is not a number.
    with open(text, "w", encoding="utf-8") as f:
        f.write("駅前1,R1,2014,01,03,5,0,21,10,30,1,3,スキンA,0003,500,x,1500,乙社,20,コンドーム・スキン\n")
    with pytest.raises(all_reports.ReportRunError) as err:
        all_reports.run_all_reports(spark, text, f"{scratch}/out", "text")
    assert "condom_units_by_year" in str(err.value)
    assert "rice_ball_units_by_item" not in str(err.value)


def test_text_receipt_totals_need_only_17_fields(spark, scratch):
    text = f"{scratch}/pos.txt"
    # Made-up POS lines: the second has only 17 fields, enough for receipt totals.
    with open(text, "w", encoding="utf-8") as f:
        f.write("駅前1,R1,2014,01,03,5,0,21,10,30,1,3,柿の種,0007,100,3,300,丁社,40,米菓\n")
        f.write("駅前1,R2,2014,01,03,5,0,21,10,30,2,3,柿の種,0007,100,1,100\n")
    lines = all_reports.read_pos_text(spark, text, short_rows="drop")
    receipt_lines = all_reports.read_pos_text(spark, text, min_fields=17)
    root = f"{scratch}/out"
    counts = {r.report: r.lines for r in all_reports.write_all_reports(spark, lines, root, receipt_lines=receipt_lines).collect()}
    assert counts["receipt_totals"] == 2
    folder = os.path.join(root, "avg_payment_by_sex")
    written = set()
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                written |= set(f.read().splitlines())
    assert written == {"1\t300", "2\t100"}
