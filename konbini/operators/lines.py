"""Row operators on POS lines: filters, derived keys and measures.

Each is a ``DataFrame -> DataFrame`` function built from Spark expressions,
so it composes with ``DataFrame.transform`` and leaves the optimizer free to
push filters into the scan and prune unused columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.functions import or_fail
from konbini.schema import ALCOHOL_KEYWORDS, BAD_LOCATION, LOCATION_CODES, POS_COLUMN_NAMES

BAD_NUMBER_POLICIES = ("fail", "drop", "zero")


def in_category(lines: DataFrame, name: str) -> DataFrame:
    """Lines whose category name equals ``name`` exactly (no trimming or folding)."""
    return lines.filter(F.col("category_name") == F.lit(name))


def keyword_match(column: str | Column, keywords: Iterable[str]) -> Column:
    """True where ``column`` contains any keyword as a plain, case-sensitive
    substring; NULL where it is NULL."""
    c = F.col(column) if isinstance(column, str) else column
    kws = list(keywords)
    if not kws:
        raise ValueError("at least one keyword is needed")
    return reduce(lambda a, b: a | b, [c.contains(k) for k in kws])


def matching_keywords(lines: DataFrame, keywords: Iterable[str] = ALCOHOL_KEYWORDS) -> DataFrame:
    """Lines whose **category** name contains any keyword; a line matching
    several keywords is kept once."""
    return lines.filter(keyword_match("category_name", keywords))


def excluding_keywords(lines: DataFrame, keywords: Iterable[str] = ALCOHOL_KEYWORDS) -> DataFrame:
    """Lines whose category name contains none of the keywords: the exact
    complement of :func:`matching_keywords` (a NULL category is kept here)."""
    return lines.filter(~F.coalesce(keyword_match("category_name", keywords), F.lit(False)))


def with_revenue(lines: DataFrame, alias: str = "revenue") -> DataFrame:
    """Add revenue = quantity x unit price (64-bit). The stored ``line_total``
    is a different measure and is left alone."""
    return lines.withColumn(alias, F.col("quantity") * F.col("unit_price"))


_GRAINS = {
    "year": ("sale_year",),
    "month": ("sale_year", "sale_month"),
    "date": ("sale_year", "sale_month", "sale_day"),
}


def period_key(grain: str) -> Column:
    """A year, year-month or date key: the raw fields joined with no separator
    and no padding, so '2014','7' gives '20147'."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}, not {grain!r}")
    return F.concat(*[F.col(c) for c in _GRAINS[grain]])


def calendar_date() -> Column:
    """The calendar date of a line from its text date fields, padded or not;
    NULL when they do not form a date (no error under ANSI mode)."""
    parts = [F.col(c).try_cast("int") for c in ("sale_year", "sale_month", "sale_day")]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def with_period(lines: DataFrame, grain: str, alias: str) -> DataFrame:
    """Add the ``grain`` period key as column ``alias``."""
    return lines.withColumn(alias, period_key(grain))


def location_code(
    column: str = "location", mapping: Mapping[str, str] = LOCATION_CODES, default: str = BAD_LOCATION
) -> Column:
    """The code of a store location: exact matches only, anything else ``default``."""
    c = F.col(column)
    items = list(mapping.items())
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for name, code in items[1:]:
        expr = expr.when(c == F.lit(name), F.lit(code))
    return expr.otherwise(F.lit(default))


def with_location_code(
    lines: DataFrame, mapping: Mapping[str, str] = LOCATION_CODES, default: str = BAD_LOCATION, alias: str = "location_code"
) -> DataFrame:
    """Add the location code; unlisted locations get ``default`` and are kept."""
    return lines.withColumn(alias, location_code("location", mapping, default))


def clean_measures(lines: DataFrame, cols: Iterable[str], on_bad: str) -> DataFrame:
    """Apply a bad-number policy to measures that parsing left NULL.

    ``fail`` stops the job on a NULL, ``drop`` removes the line, ``zero``
    counts it as 0. Apply it after the report's filter, to the measures the
    report reads, so other lines and columns are never checked.
    """
    cols = list(cols)
    if on_bad not in BAD_NUMBER_POLICIES:
        raise ValueError(f"on_bad must be one of {BAD_NUMBER_POLICIES}, not {on_bad!r}")
    if on_bad == "drop":
        return lines.dropna(subset=cols)
    if on_bad == "zero":
        return lines.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in cols})
    return lines.withColumns({c: or_fail(c, f"unparseable number in column {c}") for c in cols})


def line_digest(columns: Iterable[str] = POS_COLUMN_NAMES) -> Column:
    """The SHA-256 of a line's values: equal for lines that are equal in all ``columns``, nulls included.

    Grouping by it takes a fraction of the memory that the values would. Each
    value is preceded by its length, so that no two lines read the same.
    """
    values = [F.col(name).cast("string") for name in columns]
    parts = [F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))
