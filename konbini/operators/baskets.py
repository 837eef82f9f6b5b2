"""Basket analysis: lines of receipts that hold an anchor line.

A basket is all lines sharing a receipt number. "Receipts holding X" is a
left semi-join of the lines on the distinct receipt numbers of X-lines: it
keeps every line of such a receipt exactly once however many X-lines it
has, which an inner join would not.

No broadcast hint is given: the anchor receipt set grows with the data.
Adaptive execution turns the join into a broadcast when the runtime size is
small. When one receipt is hot, it splits that receipt's partition of the
lines (the left side) across several tasks; that needs both join inputs to
come straight from shuffles, so the anchor receipt numbers are not made
distinct first. A sort-merge semi-join keeps only the first matching anchor
row per receipt, so repeated anchor lines cost no memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.operators.lines import keyword_match
from konbini.schema import ALCOHOL_KEYWORDS


def lines_of_receipts_with(lines: DataFrame, anchor: Column, receipt_key: str = "receipt_id") -> DataFrame:
    """Every line of every receipt having at least one line where ``anchor`` holds."""
    anchor_receipts = lines.filter(anchor).select(receipt_key)
    return lines.join(anchor_receipts, receipt_key, "left_semi")


def basket_lines(lines: DataFrame, keywords: Iterable[str] = ALCOHOL_KEYWORDS) -> DataFrame:
    """All lines of receipts with a line whose category contains a keyword,
    as (receipt_id, item_name, quantity, category_name). Keyword lines and
    repeated lines are kept."""
    kws = list(keywords)
    baskets = lines_of_receipts_with(lines, keyword_match("category_name", kws))
    return baskets.select("receipt_id", "item_name", "quantity", "category_name")


def co_purchased(baskets: DataFrame, keywords: Iterable[str] = ALCOHOL_KEYWORDS, measure: Column | None = None) -> DataFrame:
    """Units per (item_name, category_name) over basket lines whose category
    contains none of the keywords. Keyword lines are dropped before their
    quantity is read."""
    kws = list(keywords)
    rest = baskets.filter(~F.coalesce(keyword_match("category_name", kws), F.lit(False)))
    qty = F.col("quantity") if measure is None else measure
    return rest.groupBy("item_name", "category_name").agg(F.sum(qty.cast("bigint")).alias("units"))
