"""Column expressions shared by the sources and operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so it stays inside whole-stage code generation.
"""

from konbini.functions.expressions import (
    ascii_integer,
    field,
    fields_of,
    integer_division,
    or_fail,
    text_or_empty,
)

__all__ = [
    "ascii_integer",
    "field",
    "fields_of",
    "integer_division",
    "or_fail",
    "text_or_empty",
]
