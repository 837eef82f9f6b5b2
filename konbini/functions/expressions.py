"""Parsing and arithmetic expressions with the POS data's exact rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written in plain ASCII: optional sign, digits 0-9, no blanks.
# ``\z`` anchors at the very end; ``$`` would also match before a final newline.
ASCII_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_integer(text: Column | str) -> Column:
    """The 64-bit value of ``text`` when it is a plain ASCII integer, else NULL.

    Blanks, full-width digits, decimals and values outside 64 bits give NULL.
    ``try_cast`` alone would accept surrounding blanks, hence the pattern.
    """
    c = _col(text)
    return F.when(c.rlike(ASCII_INTEGER_PATTERN), c.try_cast("bigint"))


def fields_of(line: Column | str, separator: str = ",") -> Column:
    """Split a text line at every ``separator``, dropping trailing empty fields.

    There is no quoting: a separator inside a value shifts later fields. An
    empty line gives one empty field.
    """
    sep = "\\" + separator if separator in ".|+*?^$()[]{}\\" else separator
    return F.split(F.regexp_replace(_col(line), sep + "+\\z", ""), sep, -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, position)


def or_fail(value: Column | str, message: str) -> Column:
    """``value``, or a job failure with ``message`` where it is NULL.

    Use it inside the expression that is aggregated so the check cannot be
    pruned away as an unused column.
    """
    return F.coalesce(_col(value), F.raise_error(F.lit(message)))


def integer_division(numerator: str, denominator: str) -> Column:
    """``numerator div denominator`` for two column names, truncated toward zero.

    -7 over 2 gives -3 (``floor`` would give -4).
    """
    return F.expr(f"`{numerator}` div `{denominator}`")


def text_or_empty(value: Column | str) -> Column:
    """``value`` as text, with NULL written as an empty string."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))
