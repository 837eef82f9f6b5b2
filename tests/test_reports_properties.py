"""Reports on generated POS tables against plain-Python computations."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from konbini.operators import sum_by
from konbini.plans import market_basket, reports
from konbini.schema import ALCOHOL_KEYWORDS, POS_SCHEMA

# Made-up values for generated test rows, including near-miss spellings.
CATEGORIES = ["おにぎり・おむすび", "おにぎり・おむすび ", "ビール・発泡酒", "料理酒・みりん", "米菓", "新規アイテム", "コンドーム・スキン"]
ITEMS = ["鮭", "梅", "鮭 ", "缶ビール", "柿の種", "a,b"]
RECEIPTS = ["R1", "R2", "R3", "R4"]

row = st.tuples(
    st.sampled_from(RECEIPTS),
    st.sampled_from(ITEMS),
    st.sampled_from(CATEGORIES),
    st.one_of(st.none(), st.sampled_from(["1", "2", "0", ""])),
    st.integers(min_value=-3, max_value=5),
    st.integers(min_value=0, max_value=500),
)


def _frame(spark, rows):
    full = [("駅前1", r, "2014", "01", "03", "5", "0", "21", "00", "00", sex, "3", item, None, price, qty, price * qty, None, "001", cat) for r, item, cat, sex, qty, price in rows]
    return spark.createDataFrame(full, POS_SCHEMA)


def _is_alcohol(category: str) -> bool:
    return any(k in category for k in ALCOHOL_KEYWORDS)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_reports_match_python(spark, rows):
    lines = _frame(spark, rows)

    units = defaultdict(int)
    for r, item, cat, sex, qty, price in rows:
        units[(cat, sex)] += qty
    got = {(r.category_name, r.buyer_sex): r.units for r in sum_by(lines, ["category_name", "buyer_sex"], "quantity", "units").collect()}
    assert got == dict(units)

    sexes, totals = defaultdict(list), defaultdict(int)
    for r, item, cat, sex, qty, price in rows:
        if sex is not None:
            sexes[r].append(sex)
        totals[r] += price * qty
    want_receipts = {r: (max(sexes[r]) if sexes[r] else None, totals[r]) for r in totals}
    got_receipts = {x.receipt_id: (x.buyer_sex, x.receipt_total) for x in reports.receipt_totals(lines).collect()}
    assert got_receipts == want_receipts

    by_sex = defaultdict(list)
    for sex, total in want_receipts.values():
        by_sex[sex].append(total)
    want_avg = {s: (abs(sum(v)) // len(v)) * (1 if sum(v) >= 0 else -1) for s, v in by_sex.items()}
    got_avg = {x.buyer_sex: x.avg_payment for x in reports.avg_payment_by_sex(reports.receipt_totals(lines)).collect()}
    assert got_avg == want_avg

    baskets = {r for r, item, cat, *_ in rows if _is_alcohol(cat)}
    co = defaultdict(int)
    for r, item, cat, sex, qty, price in rows:
        if r in baskets and not _is_alcohol(cat):
            co[(item, cat)] += qty
    got_co = {(x.item_name, x.category_name): x.units for x in reports.items_bought_with_alcohol(reports.alcohol_basket_lines(lines)).collect()}
    assert got_co == dict(co)

    items = defaultdict(set)
    for r, item, *_ in rows:
        items[r].add(item)
    pairs = defaultdict(int)
    for s in items.values():
        for a in s:
            for b in s:
                if a.encode() < b.encode():
                    pairs[(a, b)] += 1
    got_pairs = {(x.item_a, x.item_b): x.receipts for x in market_basket.item_pair_receipts(lines).collect()}
    assert got_pairs == dict(pairs)
