"""Reports written as text and read back give the direct results."""

from __future__ import annotations

import os

from konbini.plans import reports, text_inputs
from konbini.sources import (
    read_basket_report,
    read_pos_lines,
    read_receipt_totals_report,
    read_report,
    read_sharded_report,
    write_report,
    write_sharded_report,
)


def test_receipt_totals_round_trip(spark, data_dir, scratch):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.01")
    receipt_rows = reports.receipt_totals(lines)
    folder = f"{scratch}/receipt_totals"
    write_report(receipt_rows, folder, ["buyer_sex"], ["receipt_total"])
    stored = read_receipt_totals_report(spark, folder)
    via_text = {tuple(r) for r in text_inputs.avg_payment_from_totals(stored).collect()}
    direct = {("" if s is None else s, v) for s, v in reports.avg_payment_by_sex(receipt_rows).collect()}
    # The text form writes a NULL sex as an empty field, which reads back as "".
    assert via_text == direct


def test_basket_lines_round_trip(spark, data_dir, scratch):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.01")
    baskets = reports.alcohol_basket_lines(lines)
    folder = f"{scratch}/baskets"
    write_report(baskets, folder, ["receipt_id"], ["item_name", "quantity", "category_name"])
    stored = read_basket_report(spark, folder)
    assert stored.count() == baskets.count()
    via_text = {tuple(r) for r in text_inputs.co_purchased_from_stored(stored).collect()}
    direct = {tuple(r) for r in reports.items_bought_with_alcohol(baskets).collect()}
    assert via_text == direct


def test_rewrite_replaces_earlier_output(spark, data_dir, scratch):
    result = reports.rice_ball_units_by_item(read_pos_lines(spark, f"{data_dir}/sf0.001"))
    folder = f"{scratch}/report"
    write_report(result, folder, ["item_name"], ["units"])
    write_report(result, folder, ["item_name"], ["units"])
    assert spark.read.text(folder).count() == result.count()


def test_sharded_report_layout(spark, data_dir, scratch):
    result = reports.rice_ball_units_by_item(read_pos_lines(spark, f"{data_dir}/sf0.01"))
    folder = f"{scratch}/sharded"
    write_sharded_report(result, folder, ["item_name"], ["units"], shards=8)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) == 8
    seen = []
    for name in parts:
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            keys = [line.split("\t", 1)[0] for line in f.read().splitlines()]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
        seen += keys
    assert len(seen) == len(set(seen)) == result.count()
    rows = read_sharded_report(spark, folder).collect()
    assert {r.shard for r in rows} <= set(range(8))
    assert len(rows) == result.count()
    by_shard: dict[int, list] = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append((r.position, r.line))
    for shard_rows in by_shard.values():
        positions = sorted(p for p, _ in shard_rows)
        assert positions == list(range(1, len(positions) + 1))


def test_generic_report_reader(spark, data_dir, scratch):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.01")
    result = reports.items_bought_with_alcohol(reports.alcohol_basket_lines(lines))
    folder = f"{scratch}/co_purchased"
    write_report(result, folder, ["units"], ["item_name", "category_name"])
    back = read_report(spark, folder, [("units", "bigint")], [("item_name", "string"), ("category_name", "string")])
    assert {tuple(r) for r in back.select("item_name", "category_name", "units").collect()} == {tuple(r) for r in result.collect()}


def test_sharded_report_query_holds_every_line_once(spark, data_dir):
    from konbini.plans import result_sql
    from tests.helpers import duckdb_rows

    for folder in ("sf0.01", "odd"):
        tables = f"{data_dir}/{folder}"
        rows = text_inputs.run_report_sharded_sorted(spark, tables).collect()
        want = sorted(r[0] for r in duckdb_rows(tables, result_sql("report_sink_text")))
        assert sorted(r.line for r in rows) == want
        by_shard: dict[int, list] = {}
        for r in rows:
            by_shard.setdefault(r.shard, []).append(r)
        for shard, shard_rows in by_shard.items():
            assert 0 <= shard < 8
            ordered = sorted(shard_rows, key=lambda r: r.position)
            assert [r.position for r in ordered] == list(range(1, len(ordered) + 1))
            keys = [r.line.split("\t", 1)[0].encode("utf-8") for r in ordered]
            assert keys == sorted(keys)


def test_sharded_report_keeps_the_order_of_the_file(spark, scratch):
    with open(f"{scratch}/part-00003-x.txt", "w", encoding="utf-8") as out:
        out.write("b\t1\na\t2\nc\t3\n")
    rows = read_sharded_report(spark, scratch).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(3, 1, "b\t1"), (3, 2, "a\t2"), (3, 3, "c\t3")]
