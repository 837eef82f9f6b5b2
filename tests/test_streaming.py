"""Streaming ingest and stream reports on made-up deliveries arriving in waves."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from konbini.plans import ingest, reports
from konbini.schema import DROPS_SCHEMA
from konbini.streaming import STREAM_REPORTS, current_report, load_batch, read_curated, read_quarantine, start_ingest

T0 = datetime.datetime(2014, 1, 4, 9, 0, 0)


def _pos(receipt, item, qty, category, hour="21"):
    return f"駅前1,{receipt},2014,01,03,5,0,{hour},10,30,1,3,{item},0005,200,{qty},{200 if qty.isdigit() else 0},丙社,30,{category}"


# Made-up delivered files: a first delivery, a redelivery of the same file a
# day later, a late file with a bad measure and a short line, and a file
# whose receipt continues one from the first file.
WAVES = [
    [
        ("drops/2014-01-03/st001.csv", 1, T0, _pos("R1", "缶ビール", "2", "ビール・発泡酒")),
        ("drops/2014-01-03/st001.csv", 2, T0, _pos("R1", "鮭おにぎり", "1", "おにぎり・おむすび")),
        ("drops/2014-01-03/st001.csv", 3, T0, "short,line"),
    ],
    [
        ("drops/2014-01-03/st001.csv", 1, T0 + datetime.timedelta(days=1), _pos("R1", "缶ビール", "2", "ビール・発泡酒")),
        ("drops/2014-01-03/st001.csv", 2, T0 + datetime.timedelta(days=1), _pos("R1", "鮭おにぎり", "1", "おにぎり・おむすび")),
        ("drops/2014-01-03/st001.csv", 3, T0 + datetime.timedelta(days=1), "short,line"),
        ("drops/2013-12-01/st002.csv", 1, T0 + datetime.timedelta(days=1), _pos("R2", "清酒", "x", "日本酒")),
        ("drops/2013-12-01/st002.csv", 2, T0 + datetime.timedelta(days=1), _pos("R2", "梅おにぎり", "3", "おにぎり・おむすび", "07")),
    ],
    [
        ("drops/2014-01-03/st003.csv", 1, T0 + datetime.timedelta(days=2), _pos("R1", "梅おにぎり", "4", "おにぎり・おむすび")),
    ],
]


def _all_rows():
    return [row for wave in WAVES for row in wave]


def test_stream_ingest_equals_batch_ingest_and_survives_restarts(spark, scratch):
    landing, curated, quarantine, checkpoint = (f"{scratch}/{n}" for n in ("landing", "curated", "quarantine", "ckpt"))
    for number, wave in enumerate(WAVES):
        spark.createDataFrame(wave, DROPS_SCHEMA).write.parquet(f"{landing}/wave={number}")
        for _ in range(2):  # a restart with nothing new adds nothing
            stream = spark.readStream.schema(DROPS_SCHEMA).parquet(landing)
            start_ingest(stream, curated, quarantine, checkpoint).awaitTermination()
    batch_rows = spark.createDataFrame(_all_rows(), DROPS_SCHEMA)
    checked = ingest.checked_deliveries(batch_rows)
    want_good = {tuple(r) for r in ingest.accepted(checked).collect()}
    want_bad = {tuple(r) for r in ingest.rejected(checked).collect()}
    got_good = {tuple(r) for r in read_curated(spark, curated).collect()}
    got_bad = {tuple(r) for r in read_quarantine(spark, quarantine).collect()}
    assert got_good == want_good and len(got_good) == 4
    assert got_bad == want_bad and {r[3] for r in got_bad} == {"short_row", "bad_measure"}
    first = [r for r in got_good if r[0] == "drops/2014-01-03/st001.csv"]
    assert all(r[2] == T0 for r in first)


def _report_rows(spark, folder):
    return {name: sorted(map(str, current_report(spark, f"{folder}/{name}", report).collect())) for name, report in STREAM_REPORTS.items()}


def test_stream_reports_match_batch_reports(spark, scratch):
    live = {f"{scratch}/reports/{name}": report for name, report in STREAM_REPORTS.items()}
    for number, wave in enumerate(WAVES):
        spark.createDataFrame(wave, DROPS_SCHEMA).write.parquet(f"{scratch}/landing/wave={number}")
        stream = spark.readStream.schema(DROPS_SCHEMA).parquet(f"{scratch}/landing")
        start_ingest(stream, f"{scratch}/curated", f"{scratch}/quarantine", f"{scratch}/ckpt", reports=live).awaitTermination()
    lines = read_curated(spark, f"{scratch}/curated")
    got = _report_rows(spark, f"{scratch}/reports")
    for name, report in STREAM_REPORTS.items():
        assert got[name] == sorted(map(str, report.combine(report.partial(lines)).collect())), name
    units = current_report(spark, f"{scratch}/reports/rice_ball_units_by_item", STREAM_REPORTS["rice_ball_units_by_item"])
    assert {tuple(r) for r in units.collect()} == {("鮭おにぎり", 1), ("梅おにぎり", 7)}
    totals = current_report(spark, f"{scratch}/reports/receipt_totals", STREAM_REPORTS["receipt_totals"])
    assert {tuple(r) for r in totals.collect()} == {tuple(r) for r in reports.receipt_totals(lines).collect()}
    assert totals.filter(F.col("receipt_id") == "R1").first().receipt_total == 3 * 200


def test_revenue_beyond_64_bits_stops_no_report(spark, scratch):
    # Made-up lines: the comma in the name puts the barcode into the price and a mistyped price into the quantity.
    # The first category has only such lines; in the second, a return in a later batch cancels one.
    def line(category, quantity="99999999999"):
        return f"駅前1,R1,2014,01,03,5,0,21,10,30,1,3,むすび,お徳用,2085347089749,{quantity},1,400,丙社,{category}"

    waves = [[line("110"), line("150"), line("150", "2")], [line("150", "-99999999999")]]
    report = STREAM_REPORTS["category_daily_units"]
    for number, texts in enumerate(waves):
        rows = [(f"drops/2014-01-03/st{number}.csv", i, T0, text) for i, text in enumerate(texts)]
        batch = spark.createDataFrame(rows, DROPS_SCHEMA)
        load_batch(batch, number, f"{scratch}/curated", f"{scratch}/quarantine", {f"{scratch}/report": report})
    totals = current_report(spark, f"{scratch}/report", report)
    assert dict(totals.dtypes)["revenue"] == "bigint"
    assert {tuple(r) for r in totals.collect()} == {("110", "20140103", 99999999999, None), ("150", "20140103", 2, 2 * 2085347089749)}
    lines = read_curated(spark, f"{scratch}/curated")
    assert {tuple(r) for r in reports.rice_ball_revenue_by_date(lines, "110").collect()} == {("20140103", None)}


def test_revenue_stored_in_64_bits_is_still_read(spark, scratch):
    sums = spark.createDataFrame([("150", "20140103", 2, 400)], "category_name string, sale_date string, units bigint, revenue bigint")
    sums.write.parquet(f"{scratch}/report/batch_id=0")
    sums.withColumn("revenue", F.col("revenue").cast("decimal(38,0)")).write.parquet(f"{scratch}/report/batch_id=1")
    totals = current_report(spark, f"{scratch}/report", STREAM_REPORTS["category_daily_units"])
    assert {tuple(r) for r in totals.collect()} == {("150", "20140103", 4, 800)}


def test_stop_before_a_commit_doubles_nothing_in_the_reports(spark, scratch):
    live = {f"{scratch}/reports/{name}": report for name, report in STREAM_REPORTS.items()}
    places = (f"{scratch}/curated", f"{scratch}/quarantine")
    batches = [spark.createDataFrame(wave, DROPS_SCHEMA) for wave in WAVES]
    load_batch(batches[0], 0, *places, live)
    load_batch(batches[1], 1, *places, live)
    before = _report_rows(spark, f"{scratch}/reports")
    # As if the run had stopped when the files were there but not the mark of a finished write.
    for folder in (*places, *live):
        os.rename(f"{folder}/batch_id=1/_SUCCESS", f"{folder}/batch_id=1/_stopped")
    assert _report_rows(spark, f"{scratch}/reports") == before
    load_batch(batches[1], 1, *places, live)
    assert _report_rows(spark, f"{scratch}/reports") == before


def test_replayed_batch_changes_nothing(spark, scratch):
    curated, quarantine = f"{scratch}/curated", f"{scratch}/quarantine"
    first = spark.createDataFrame(WAVES[0], DROPS_SCHEMA)
    second = spark.createDataFrame(WAVES[1], DROPS_SCHEMA)
    load_batch(first, 0, curated, quarantine)
    before = sorted(tuple(r) for r in read_curated(spark, curated).collect())
    load_batch(first, 0, curated, quarantine)  # replay of batch 0 after a crash
    assert sorted(tuple(r) for r in read_curated(spark, curated).collect()) == before
    load_batch(second, 1, curated, quarantine)
    load_batch(second, 1, curated, quarantine)  # replay of batch 1
    rows = read_curated(spark, curated).collect()
    assert len(rows) == len({(r.drop_file, r.line_no) for r in rows}) == 3
    assert len(read_quarantine(spark, quarantine).collect()) == 2
