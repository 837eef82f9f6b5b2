"""Every report on a small hand-made POS text file, and the edge cases of
its parsing and bad-number rules, with results worked out by hand."""

from __future__ import annotations

import pytest

from konbini.plans import reports
from konbini.sources import read_pos_text

# Made-up receipt lines for the test: six receipts covering a category with
# two alcohol keywords, two alcohol lines on one basket, discounted lines,
# repeated lines, one name in two categories, an unknown location, 酒 in an
# item name only, an alcohol-only basket and January in two years.
GOLDEN = """\
オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,鮭おにぎり,0001,110,2,220,甲社,10,おにぎり・おむすび
オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,梅おにぎり,0002,100,1,100,甲社,10,おにぎり・おむすび
オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,スキンB,0004,800,1,800,乙社,20,コンドーム・スキン
駅前1,R2,2014,01,03,5,0,21,10,30,1,3,缶ビール,0005,200,2,400,丙社,30,ビール・発泡酒
駅前1,R2,2014,01,03,5,0,21,10,30,1,3,赤ワイン,0006,600,1,600,丙社,31,ワイン
駅前1,R2,2014,01,03,5,0,21,10,30,1,3,柿の種,0007,100,3,300,丁社,40,米菓
駅前1,R2,2014,01,03,5,0,21,10,30,1,3,鮭おにぎり,0001,110,1,100,甲社,10,おにぎり・おむすび
駅前1,R2,2014,01,03,5,0,21,10,30,1,3,スキンA,0003,500,3,1500,乙社,20,コンドーム・スキン
ロードサイド1,R3,2014,01,03,5,0,21,40,00,2,2,清酒,0008,300,1,300,丙社,32,日本酒
ロードサイド1,R3,2014,01,03,5,0,21,40,00,2,2,柿の種,0007,100,1,100,丁社,40,米菓
ロードサイド1,R3,2014,01,03,5,0,21,40,00,2,2,柿の種,0007,100,1,100,丁社,40,米菓
ロードサイド1,R3,2014,01,03,5,0,21,40,00,2,2,柿の種,0009,120,1,120,丁社,99,新規アイテム
住宅街1,R4,2014,02,01,6,1,23,59,59,2,3,スキンA,0003,500,2,951,乙社,20,コンドーム・スキン
住宅街1,R4,2014,02,01,6,1,23,59,59,2,3,週刊誌,0010,300,2,600,戊社,99,新規アイテム
住宅街2,R5,2013,01,05,6,1,09,00,00,1,2,スキンB,0004,800,4,3200,乙社,20,コンドーム・スキン
住宅街2,R5,2013,01,05,6,1,09,00,00,1,2,酒まんじゅう,0011,123,1,123,丁社,41,和菓子
駅前1,R6,2014,01,04,6,1,09,30,00,1,4,缶チューハイ,0012,150,5,750,丙社,33,チューハイ
"""

EXPECTED = {
    "rice_ball_units_total": {("onigiri", 4)},
    "rice_ball_units_by_item": {("梅おにぎり", 1), ("鮭おにぎり", 3)},
    "rice_ball_revenue_by_date": {("20131231", 320), ("20140103", 110)},
    "new_item_units_by_item": {("柿の種", 1), ("週刊誌", 2)},
    "receipt_totals": {("R1", "1", 1120), ("R2", "1", 2900), ("R3", "2", 620), ("R4", "2", 1551), ("R5", "1", 3323), ("R6", "1", 750)},
    "avg_payment_by_sex": {("1", 2023), ("2", 1085)},
    "condom_units_by_year": {("2013", 5), ("2014", 5)},
    "condom_units_by_month": {("201301", 4), ("201312", 1), ("201401", 3), ("201402", 2)},
    "condom_units_by_weekday": {("2", 1), ("5", 3), ("6", 6)},
    "condom_units_by_age": {("2", 5), ("3", 5)},
    "condom_units_by_location": {("1", 1), ("2", 3), ("4", 2), ("Bad Status", 4)},
    "condom_units_by_sex": {("1", 8), ("2", 2)},
    "condom_revenue_by_sex": {("1", 5500), ("2", 1000)},
    "alcohol_units_by_hour": {("09", 5), ("21", 4)},
    "items_bought_with_alcohol": {
        ("スキンA", "コンドーム・スキン", 3),
        ("柿の種", "新規アイテム", 1),
        ("柿の種", "米菓", 5),
        ("鮭おにぎり", "おにぎり・おむすび", 1),
    },
}


def _write(folder: str, text: str) -> str:
    path = f"{folder}/pos.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _run(spark, path: str, name: str, short_rows: str = "fail"):
    lines = read_pos_text(spark, path, short_rows=short_rows)
    report = reports.REPORTS[name]
    source = lines if report.source == "lines" else reports.REPORTS[report.source].compute(lines)
    return {tuple(r) for r in report.compute(source).collect()}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_report(spark, scratch, name):
    assert _run(spark, _write(scratch, GOLDEN), name) == EXPECTED[name]


def test_golden_basket_lines(spark, scratch):
    lines = read_pos_text(spark, _write(scratch, GOLDEN))
    got = reports.alcohol_basket_lines(lines).collect()
    assert len(got) == 10 and sum(r.quantity for r in got) == 19
    assert {r.receipt_id for r in got} == {"R2", "R3", "R6"}


def test_no_match_gives_no_rows(spark, scratch):
    text = "".join(line + "\n" for line in GOLDEN.splitlines() if "おにぎり・おむすび" not in line)
    path = _write(scratch, text)
    for name in ("rice_ball_units_total", "rice_ball_units_by_item", "rice_ball_revenue_by_date"):
        assert _run(spark, path, name) == set()


@pytest.mark.parametrize("quantity", ["x", "1.5", "", " 5", "５"])
def test_bad_rice_ball_quantity(spark, scratch, quantity):
    extra = f"オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,鮭おにぎり,0001,110,{quantity},220,甲社,10,おにぎり・おむすび\n"
    path = _write(scratch, GOLDEN + extra)
    with pytest.raises(Exception):
        _run(spark, path, "rice_ball_units_total")
    for name in ("rice_ball_units_by_item", "rice_ball_revenue_by_date", "new_item_units_by_item", "condom_units_by_sex", "items_bought_with_alcohol"):
        assert _run(spark, path, name) == EXPECTED[name]


def test_bad_unit_price_only_skips_revenue(spark, scratch):
    extra = "オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,梅おにぎり,0002,x,1,100,甲社,10,おにぎり・おむすび\n"
    path = _write(scratch, GOLDEN + extra)
    assert _run(spark, path, "rice_ball_units_total") == {("onigiri", 5)}
    assert _run(spark, path, "rice_ball_units_by_item") == {("梅おにぎり", 2), ("鮭おにぎり", 3)}
    assert _run(spark, path, "rice_ball_revenue_by_date") == EXPECTED["rice_ball_revenue_by_date"]


def test_bad_amount_counts_as_zero(spark, scratch):
    extra = "住宅街1,R7,2014,02,01,6,1,23,59,59,2,3,週刊誌,0010,300,2,x,戊社,99,新規アイテム\n"
    path = _write(scratch, GOLDEN + extra)
    assert ("R7", "2", 0) in _run(spark, path, "receipt_totals")
    assert ("2", 723) in _run(spark, path, "avg_payment_by_sex")


def test_mean_truncates_toward_zero(spark, scratch):
    extra = "住宅街1,R7,2014,02,01,6,1,23,59,59,2,3,週刊誌,0010,300,2,-2178,戊社,99,新規アイテム\n"
    assert ("2", -2) in _run(spark, _write(scratch, GOLDEN + extra), "avg_payment_by_sex")


def test_bad_alcohol_quantity(spark, scratch):
    extra = "駅前1,R2,2014,01,03,5,0,21,10,30,1,3,缶ビール,0005,200,x,400,丙社,30,ビール・発泡酒\n"
    path = _write(scratch, GOLDEN + extra)
    with pytest.raises(Exception):
        _run(spark, path, "alcohol_units_by_hour")
    lines = read_pos_text(spark, path)
    assert reports.alcohol_basket_lines(lines).count() == 11
    assert _run(spark, path, "items_bought_with_alcohol") == EXPECTED["items_bought_with_alcohol"]


def test_empty_category_and_blank_line_are_short_rows(spark, scratch):
    for extra in ("駅前1,R8,2014,01,03,5,0,21,10,30,1,3,飴,0013,100,1,100,丁社,42,\n", "\n"):
        path = _write(scratch, GOLDEN + extra)
        with pytest.raises(Exception):
            _run(spark, path, "condom_units_by_sex")
        assert _run(spark, path, "condom_units_by_sex", short_rows="drop") == EXPECTED["condom_units_by_sex"]


def test_comma_in_name_shifts_fields_and_extra_field_is_ignored(spark, scratch):
    shifted = "オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,a,b,0001,110,2,220,甲社,10,おにぎり・おむすび\n"
    path = _write(scratch, GOLDEN + shifted)
    assert _run(spark, path, "rice_ball_units_total") == {("onigiri", 4)}
    wider = GOLDEN.replace("0012,150,5,750,丙社,33,チューハイ", "0012,150,5,750,丙社,33,チューハイ,extra")
    assert _run(spark, _write(scratch, wider), "alcohol_units_by_hour") == EXPECTED["alcohol_units_by_hour"]


def test_header_line_is_data(spark, scratch):
    header = ",".join(
        ["location", "receipt_id", "sale_year", "sale_month", "sale_day", "weekday_flag", "holiday_flag", "sale_hour", "sale_minute", "sale_second", "buyer_sex", "buyer_age", "item_name", "jan_code", "unit_price", "quantity", "line_total", "maker", "category_code", "category_name"]
    )
    path = _write(scratch, header + "\n" + GOLDEN)
    assert ("buyer_sex", 0) in _run(spark, path, "avg_payment_by_sex")
    assert _run(spark, path, "condom_units_by_sex") == EXPECTED["condom_units_by_sex"]


def test_unpadded_dates_share_a_key(spark, scratch):
    extra = (
        "オフィス街1,R9,2014,1,11,2,0,08,05,00,1,2,鮭おにぎり,0001,110,1,110,甲社,10,おにぎり・おむすび\n"
        "オフィス街1,R9,2014,11,1,2,0,08,05,00,1,2,鮭おにぎり,0001,110,1,110,甲社,10,おにぎり・おむすび\n"
    )
    assert ("2014111", 220) in _run(spark, _write(scratch, GOLDEN + extra), "rice_ball_revenue_by_date")


def test_sums_are_64_bit(spark, scratch):
    extra = "オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,鮭おにぎり,0001,110,2000000000,220,甲社,10,おにぎり・おむすび\n"
    assert _run(spark, _write(scratch, GOLDEN + extra + extra), "rice_ball_units_total") == {("onigiri", 4_000_000_004)}


def test_receipt_sex_is_greatest(spark, scratch):
    text = GOLDEN.replace("オフィス街1,R1,2013,12,31,2,0,08,05,00,1,2,梅おにぎり", "オフィス街1,R1,2013,12,31,2,0,08,05,00,2,2,梅おにぎり")
    assert ("R1", "2", 1120) in _run(spark, _write(scratch, text), "receipt_totals")
