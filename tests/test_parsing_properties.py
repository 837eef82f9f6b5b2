"""Property tests of the text-parsing expressions against plain Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from konbini.functions import ascii_integer, fields_of

_INT = re.compile(r"[+-]?[0-9]+")


def _python_integer(text):
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def _java_split(line: str) -> list[str]:
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


_TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-, .x\t５\n")), max_size=24)


@settings(max_examples=1, deadline=None)
@given(st.lists(_TEXT, min_size=50, max_size=50), st.lists(st.integers(min_value=-(2**70), max_value=2**70).map(str), min_size=20, max_size=20))
def test_ascii_integer_and_split(spark, texts, numbers):
    values = texts + numbers + ["", "+", "-0", "00", "9223372036854775807", "9223372036854775808", "-9223372036854775808", " 5", "5 ", "5\n"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", ascii_integer("t").alias("n"), fields_of("t").alias("f")).collect()
    for r in rows:
        assert r.n == _python_integer(r.t), r.t
        assert r.f == _java_split(r.t), r.t
