"""Find passages of benchmark items inside documents.

All windows of consecutive item words go into one Aho-Corasick automaton
whose letters are words, so a document is read once whatever the number of
items. Hits are word positions, which map back to offsets in the original
text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.words import normal_words

#: Words are runs of ASCII letters and digits and of any characters beyond ASCII; A to Z count as a to z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: So many benchmark words take about 0.8 GB in each Python worker.
MAX_WORDS = 1_000_000
_RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,passages:array<struct<start:bigint,end:bigint,words:bigint>>>"


class ItemMatcher:
    """Finds the windows of a list of ``(item id, UTF-8 text)`` in word lists."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text))
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(words[at : at + window], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, names in owners.items():
            self.automaton.add_word(words, (len(words), names))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def hits(self, words: list[bytes]) -> tuple[set[str], list[tuple[int, int]]]:
        """The items found and the ``(first, end)`` word ranges of their windows."""
        if self.empty or not words:
            return set(), []
        number, items, ranges = self.numbers.get, set(), []
        for last, (size, names) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            items |= names
            ranges.append((last + 1 - size, last + 1))
        return items, ranges


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((first, end))
    return out


def _overlap(text: bytes | None, matcher: ItemMatcher) -> dict:
    words, passages = normal_words(text), []
    items, found = matcher.hits(words)
    ranges = merged(found)
    if ranges:
        places = [m.span() for m in _WORD.finditer(text.lower().decode())]
        passages = [{"start": places[a][0], "end": places[b - 1][1], "words": b - a} for a, b in ranges]
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in ranges), "items": sorted(items), "passages": passages}


def benchmark_overlap(
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    window: int = 10,
    max_words: int = MAX_WORDS,
    least_words: int = 1,
):
    """A column function that reports how a text overlaps with ``benchmark``.

    The result of ``overlap(text)`` is a struct: ``n_words``, ``n_hit``
    (words inside any found window), ``items`` (ids, as text, of the items
    with a found window) and ``passages`` (code-point ranges in the original
    text, end exclusive, and their words). An item of fewer than ``window`` words is one
    window, and one of fewer than ``least_words`` is left out; null texts and
    items have no words.

    The items are sent to every executor, and each Python worker builds the
    automaton once and keeps it. So their number of words is checked first:
    beyond ``max_words`` a ``ValueError`` asks for the benchmark in parts.
    """
    items = benchmark.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("string").alias("item"), F.encode(text_column, "UTF-8").alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.regexp_count(F.lower(F.col("text").cast("string")), F.lit(_WORD.pattern))), F.lit(0))).first()[0]
    if size > max_words:
        raise ValueError(f"the benchmark holds {size} words, over max_words={max_words}; pass it in parts")
    rows = [(item or "", bytes(text)) for item, text in items.orderBy("item", "text").collect()]
    shared = benchmark.sparkSession.sparkContext.broadcast([row for row in rows if len(normal_words(row[1])) >= least_words])

    @F.arrow_udf(_RESULT)
    def overlap(texts: pa.Array) -> pa.Array:
        matcher = _matcher(shared, window)
        rows = [_overlap(text.as_py(), matcher) for text in texts]
        passage = pa.struct({"start": pa.int64(), "end": pa.int64(), "words": pa.int64()})
        fields = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string())}
        return pa.array(rows, pa.struct(fields | {"passages": pa.list_(passage)}))

    def column(text: Column) -> Column:
        return overlap(F.encode(text, "UTF-8"))

    return column


@lru_cache(maxsize=1)
def _matcher(shared: Broadcast, window: int) -> ItemMatcher:
    return ItemMatcher(shared.value, window)
