"""Grouped sums and receipt-level aggregates.

All measures are 64-bit sums, which Spark computes as a partial aggregate
before the shuffle and a final one after it: a hot key (one store or one
receipt holding a large share of the rows) is combined map-side and never
lands on one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.functions import integer_division


def sum_by(df: DataFrame, keys: Sequence[str | Column], measure: str | Column, alias: str) -> DataFrame:
    """Sum ``measure`` by ``keys``. A constant key gives at most one row:
    no matching rows give no row, never a NULL sum."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*keys).agg(F.sum(m.cast("bigint")).alias(alias))


def wide_revenue() -> Column:
    """The exact sum of quantity x unit price as a 38-digit decimal, for lines parsed from text.

    A comma inside a product name puts the barcode into the unit price, and
    such a price times a mistyped number exceeds 64 bits. ``try_cast`` the
    final total to ``bigint``: it is NULL only where it does not fit.
    """
    quantity, unit_price = (F.col(name).cast("decimal(19,0)") for name in ("quantity", "unit_price"))
    return F.sum(quantity * unit_price)


def receipts(
    lines: DataFrame,
    receipt_key: str = "receipt_id",
    attributes: Sequence[str] = ("buyer_sex",),
    amount: str | Column = "line_total",
) -> DataFrame:
    """One row per receipt: each attribute is the greatest non-NULL value on
    its lines (binary string order), and ``receipt_total`` sums ``amount``
    over all its lines, repeats included.

    Store and date are not part of the receipt key.
    """
    amt = F.col(amount) if isinstance(amount, str) else amount
    return lines.groupBy(receipt_key).agg(
        *[F.max(a).alias(a) for a in attributes],
        F.sum(amt.cast("bigint")).alias("receipt_total"),
    )


def average_payment(receipt_rows: DataFrame, keys: Sequence[str], with_count: bool = False) -> DataFrame:
    """Mean receipt total per ``keys``, truncated toward zero (64-bit).

    A NULL key is its own group.
    """
    grouped = receipt_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("receipt_total").alias("_sum_total"),
    )
    out = [*keys]
    if with_count:
        out.append("receipts")
    return grouped.select(*out, integer_division("_sum_total", "receipts").alias("avg_payment"))
