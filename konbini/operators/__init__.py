"""DataFrame operators: filters, derived columns, grouped sums, baskets."""

from konbini.operators.aggregate import average_payment, receipts, sum_by, wide_revenue
from konbini.operators.baskets import basket_lines, co_purchased, lines_of_receipts_with
from konbini.operators.lines import (
    calendar_date,
    clean_measures,
    excluding_keywords,
    in_category,
    keyword_match,
    line_digest,
    location_code,
    matching_keywords,
    period_key,
    with_location_code,
    with_period,
    with_revenue,
)

__all__ = [
    "average_payment",
    "basket_lines",
    "calendar_date",
    "clean_measures",
    "co_purchased",
    "excluding_keywords",
    "in_category",
    "keyword_match",
    "line_digest",
    "lines_of_receipts_with",
    "location_code",
    "matching_keywords",
    "period_key",
    "receipts",
    "sum_by",
    "wide_revenue",
    "with_location_code",
    "with_period",
    "with_revenue",
]
