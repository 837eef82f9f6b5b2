"""Analytics on small made-up inputs, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from konbini.plans import analytics, deliveries, ingest, prices, registers
from konbini.schema import DROPS_SCHEMA, HEADS_SCHEMA, PRICED_SALES_SCHEMA
from konbini.sources import read_pos_text
from tests.test_golden import GOLDEN

RICE, SKIN, NEW = "おにぎり・おむすび", "コンドーム・スキン", "新規アイテム"

EXPECTED = {
    "basket_size_distribution": {(1, 1, 5, 750), (2, 2, 9, 4874), (3, 1, 4, 1120), (4, 1, 4, 620), (5, 1, 10, 2900)},
    "duplicate_lines_by_location": {
        ("オフィス街1", 3, 3, 0),
        ("駅前1", 6, 6, 0),
        ("ロードサイド1", 4, 3, 1),
        ("住宅街1", 2, 2, 0),
        ("住宅街2", 2, 2, 0),
    },
    "alcohol_receipt_share_by_hour": {("08", 1, 0, 0.0), ("09", 2, 1, 0.5), ("21", 2, 2, 1.0), ("23", 1, 0, 0.0)},
    "store_daily_sales": {
        ("オフィス街1", "20131231", 1, 3, 1120),
        ("駅前1", "20140103", 1, 5, 2900),
        ("ロードサイド1", "20140103", 1, 4, 620),
        ("住宅街1", "20140201", 1, 2, 1551),
        ("住宅街2", "20130105", 1, 2, 3323),
        ("駅前1", "20140104", 1, 1, 750),
    },
    "money_measure_gap_by_category": {
        (RICE, 3, 1, 430, 420, 10),
        (SKIN, 4, 1, 6500, 6451, 49),
        ("ビール・発泡酒", 1, 0, 400, 400, 0),
        ("ワイン", 1, 0, 600, 600, 0),
        ("米菓", 3, 0, 500, 500, 0),
        ("日本酒", 1, 0, 300, 300, 0),
        (NEW, 2, 0, 720, 720, 0),
        ("和菓子", 1, 0, 123, 123, 0),
        ("チューハイ", 1, 0, 750, 750, 0),
    },
    "items_bought_with_category": {
        ("スキンB", SKIN, 1, 1),
        ("スキンA", SKIN, 3, 1),
        ("缶ビール", "ビール・発泡酒", 2, 1),
        ("赤ワイン", "ワイン", 1, 1),
        ("柿の種", "米菓", 3, 1),
    },
    "item_abc_classes": {
        ("スキンB", SKIN, 4000, 1, 4000, "A"),
        ("スキンA", SKIN, 2500, 2, 6500, "A"),
        ("缶チューハイ", "チューハイ", 750, 3, 7250, "A"),
        ("赤ワイン", "ワイン", 600, 4, 7850, "A"),
        ("週刊誌", NEW, 600, 5, 8450, "A"),
        ("柿の種", "米菓", 500, 6, 8950, "B"),
        ("缶ビール", "ビール・発泡酒", 400, 7, 9350, "B"),
        ("鮭おにぎり", RICE, 330, 8, 9680, "B"),
        ("清酒", "日本酒", 300, 9, 9980, "B"),
        ("酒まんじゅう", "和菓子", 123, 10, 10103, "C"),
        ("柿の種", NEW, 120, 11, 10223, "C"),
        ("梅おにぎり", RICE, 100, 12, 10323, "C"),
    },
}


@pytest.fixture
def lines(spark, scratch):
    path = f"{scratch}/pos.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write(GOLDEN)
    return read_pos_text(spark, path)


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_analytics(lines, name):
    assert _rows(getattr(analytics, name)(lines)) == EXPECTED[name]


def test_receipts_against_heads(spark, lines):
    heads = [("R1", "S1", 3, 1120), ("R2", "S2", 5, 2901), ("R3", "S3", 3, 520), ("R5", "S4", 2, 3323), ("R6", "S2", 1, 750), ("R9", "S1", 2, 50)]
    assert _rows(registers.receipt_reconciliation(lines, spark.createDataFrame(heads, HEADS_SCHEMA))) == {
        ("R2", "amount", 5, 0, 5, 2900, 2901),
        ("R3", "line_count", 4, 1, 3, 620, 520),
        ("R4", "no_head", 2, 0, None, 1551, None),
        ("R9", "no_lines", 0, 0, 2, 0, 50),
    }


def test_spellings_of_one_store_are_joined(spark, lines):
    # R5 is a second spelling of S1; R6 has no head, but its location has; R4's location has none.
    heads = [("R1", "S1", 3, 0), ("R2", "S2", 5, 0), ("R3", "S3", 4, 0), ("R5", "S1", 2, 0)]
    found = registers.store_conformed_lines(lines, spark.createDataFrame(heads, HEADS_SCHEMA))
    assert found.count() == 17
    assert {tuple(r) for r in found.select("receipt_id", "store_code", "store_name").collect()} == {
        ("R1", "S1", "オフィス街1"),
        ("R2", "S2", "駅前1"),
        ("R3", "S3", "ロードサイド1"),
        ("R4", None, "住宅街1"),
        ("R5", "S1", "オフィス街1"),
        ("R6", "S2", "駅前1"),
    }


def _sales(spark, rows):
    return spark.createDataFrame([("S1", day, item, "c", price, units) for day, item, price, units in rows], PRICED_SALES_SCHEMA)


def test_price_change(spark):
    monday = datetime.date(2015, 1, 5)
    weeks = [monday + datetime.timedelta(7 * i) for i in range(8)]
    rows = [(day, "x", 100 if i < 4 else 110, 7 if i < 4 else 5) for i, day in enumerate(weeks) if i != 2]
    # A markdown on a week with more sales at the usual price, and sales on the last day of the eight weeks.
    rows += [(weeks[5], "x", 110, 1), (weeks[5], "x", 50, 7), (monday + datetime.timedelta(55), "y", 10, 1)]
    found = _rows(prices.price_change_effect(_sales(spark, rows)))
    assert found == {("x", "c", datetime.date(2015, 2, 2), 100, 110, 21 / 28, 1.0)}
    assert _rows(prices.price_change_effect(_sales(spark, rows[:-1]))) == set()


def test_price_elasticity(spark):
    monday = datetime.date(2015, 1, 5)
    rows = [(monday + datetime.timedelta(7 * i), "x", 1 + i % 2, 1 if i % 2 else 4) for i in range(4)]
    # The fourth week is whole only if the sales go on to its Sunday.
    rows += [(monday + datetime.timedelta(27), "x", 2, 0)]
    (found,) = prices.category_price_elasticity(_sales(spark, rows)).collect()
    assert (found["category_name"], found["week_pairs"]) == ("c", 3) and abs(found["elasticity"] + 2) < 1e-9
    assert _rows(prices.category_price_elasticity(_sales(spark, rows[:-1]))) == {("c", 2, None)}


def _line(amount, quantity="1"):
    return f"駅前1,R1,2014,01,31,5,0,08,05,00,1,2,鮭,0001,100,{quantity},{amount},甲社,10,米菓"


def test_deliveries(spark):
    def at(*parts):
        return datetime.datetime(2014, *parts)

    a, late, other = "drops/2014-01-28/A_1.csv", "drops/2014-01-31/A_x_2.csv", "drops/2014-01-29/B_1.csv"
    rows = [
        (a, 1, at(2, 7, 23, 59), _line(100)),
        (a, 1, at(3, 1), _line(100)),
        (a, 2, at(2, 7, 23, 59), _line(900, "x")),
        (late, 1, at(2, 8), _line(30)),
        (other, 1, at(1, 30), "short"),
    ]
    drops = spark.createDataFrame(rows, DROPS_SCHEMA)
    assert _rows(deliveries.month_close_restatement(drops)) == {("2014-01", 3, 1, 100, 130)}

    def day(n):
        return datetime.date(2014, 1, n)

    assert _rows(deliveries.missing_drop_days(drops)) == {("A", day(29), day(30), 2), ("B", day(28), day(28), 1), ("B", day(30), day(31), 2)}
    assert _rows(ingest.redeliveries(drops)) == {(a, 2, at(2, 7, 23, 59), at(3, 1), 2)}
    assert {(r["drop_file"], r["delay_hours"]) for r in ingest.late_files(drops).collect()} == {(a, 239)}
