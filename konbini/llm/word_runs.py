"""Periodic runs of words: phrases that a text repeats over and over.

A run is a stretch of words that repeats with some period. The text is read
once, word by word. A word that equals an earlier one continues the diagonal
of their distance (the lag), whose matches in a row are counted. When a
diagonal breaks after enough matches, its run is complete.

Most earlier occurrences of a word lead nowhere, so few diagonals are
followed. A run of four periods has the same word at three or more multiples
of its lag in a row, each a repeat of the word one lag before; only there
does a diagonal open. And where a shorter period explains all words up to the
lag, its multiples stay closed. So the work grows as n log n, also for a text
that says one word a million times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = 4
LEAST_WORDS = 6
RUNS_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _openings(codes: np.ndarray) -> tuple[list[int], list[int]]:
    """Places and lags, by place, of the words that may lie in a run: at multiples of the lag, on its way to four periods.

    Lags are taken octave by octave, so that each step looks at fewer places than there are words.
    """
    places, lags, low = [], [], 1
    while low <= len(codes) // PERIODS:
        octave = np.arange(low, min(2 * low, len(codes) // PERIODS + 1))
        steps = (len(codes) - 1) // octave - 2
        lag = np.repeat(octave, steps)
        place = lag * (np.arange(1, len(lag) + 1) - np.repeat(np.cumsum(steps) - steps, steps))
        for ahead in (0, 1, 2):
            same = codes[place + ahead * lag] == codes[place + (ahead - 1) * lag]
            place, lag = place[same], lag[same]
        places.append(place)
        lags.append(lag)
        low *= 2
    if not places:
        return [], []
    place, lag = np.concatenate(places), np.concatenate(lags)
    order = np.lexsort((lag, place))
    return place[order].tolist(), lag[order].tolist()


def periodic_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start, then period.

    A run is at least ``PERIODS`` periods and ``LEAST_WORDS`` words long,
    can't be extended, and is named by its smallest period.
    """
    runs: list[tuple[int, int, int]] = []
    matches: dict[int, int] = {}
    places, lags = _openings(codes)
    words, upcoming, at = codes.tolist(), 0, 0
    while matches or upcoming < len(places):
        if not matches:
            at = places[upcoming]
        for lag in list(matches):
            if at < len(words) and words[at] == words[at - lag]:
                matches[lag] += 1
            else:
                length = matches.pop(lag) + lag
                if length >= max(LEAST_WORDS, PERIODS * lag):
                    runs.append((at - length, length, lag))
        while upcoming < len(places) and places[upcoming] == at:
            lag = lags[upcoming]
            upcoming += 1
            if lag in matches or any(lag % short == 0 and count > lag - short for short, count in matches.items()):
                continue
            first = at
            while first > lag and words[first - 1] == words[first - 1 - lag]:
                first -= 1
            matches[lag] = at - first + 1
        at += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def text_runs(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a UTF-8 text, and its words without the repeats, joined by one space."""
    words = (text or b"").split()
    numbers: dict[bytes, int] = {}
    runs = periodic_runs(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)))
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return runs, b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def word_runs(text: Column) -> Column:
    """``(runs, collapsed)`` of a text column, as ``RUNS_TYPE``.

    Words are split at ASCII white space and numbered from 0. ``runs`` lists
    start, length and period of every run; ``collapsed`` is the text with only
    the first period of each. A null or empty text has no runs and collapses to
    an empty one.
    """

    @F.arrow_udf(RUNS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        found = [text_runs(t.as_py()) for t in texts]
        runs = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found]
        collapsed = pa.array([c for _, c in found], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(runs, _ARROW_RUNS), collapsed], ["runs", "collapsed"])

    return find(text.cast("binary"))
