"""From when on a store's sales shifted for good.

A store's weekly amounts are cut into levels: stretches of weeks that vary
around one mean. More levels always fit better, so each costs a penalty, and
the cheapest cut is found exactly by dynamic programming over prefix sums.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.sources import read_priced_sales

LEVELS_SCHEMA = "store_code string, start_week date, weeks bigint, weekly_amount double, shift double"


def level_starts(amounts: Sequence[int], least_weeks: int = 4, penalty: float = 3.0) -> list[int]:
    """Where the levels of a series start.

    The cut minimises the squared deviations from each level's mean plus
    ``penalty`` x ln(n) x v per level, v being half the mean squared step from
    one value to the next. Ties go to fewer levels, then to the earlier start.
    Deviations are fractions, so that ties are true ties.
    """
    n = len(amounts)
    if n < 2 * least_weeks:
        return [0]
    steps = sum((b - a) ** 2 for a, b in zip(amounts, amounts[1:]))
    level_cost = penalty * math.log(n) * steps / (2 * (n - 1))
    sums, squares = [0], [0]
    for amount in amounts:
        sums.append(sums[-1] + amount)
        squares.append(squares[-1] + amount * amount)

    # best[i]: deviations, levels and the second level's start for the weeks from i on.
    best: dict[int, tuple[Fraction, int, int]] = {n: (Fraction(0), 0, n)}
    for i in range(n - least_weeks, -1, -1):
        for end in (*range(i + least_weeks, n - least_weeks + 1), n):
            deviations = squares[end] - squares[i] - Fraction((sums[end] - sums[i]) ** 2, end - i) + best[end][0]
            levels = best[end][1] + 1
            if i in best:
                less, more = deviations - best[i][0], levels - best[i][1]
                gain = float(less) + more * level_cost if more else less
                if gain > 0 or (gain == 0 and more >= 0):
                    continue
            best[i] = (deviations, levels, end)
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def store_sales_change_points(sales: DataFrame) -> DataFrame:
    """The levels of each store's weekly sales amount, with the shift from the level before.

    Weeks run Monday to Sunday; only those wholly within the sale dates of all
    stores count, and a store's weeks without sales count as zero. Amounts are
    summed up first, so a store is one row per week when its levels are sought.
    """
    span = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    if span[0] is None:
        return sales.sparkSession.createDataFrame([], LEVELS_SCHEMA)
    first = span[0] + datetime.timedelta(-span[0].weekday() % 7)
    n = max((span[1] - first).days + 1, 0) // 7
    place = F.floor(F.datediff("sale_date", F.lit(first)) / 7).alias("place")
    weekly = sales.groupBy("store_code", place).agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"))

    def levels(weeks: pd.DataFrame) -> pd.DataFrame:
        amounts = [0] * n
        for place, amount in zip(weeks["place"], weeks["amount"]):
            if 0 <= place < n:
                amounts[place] = int(amount)
        starts = level_starts(amounts) if n else []
        ends = [*starts[1:], n]
        means = [sum(amounts[a:b]) / (b - a) for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                "store_code": weeks["store_code"].iloc[0],
                "start_week": [first + datetime.timedelta(7 * a) for a in starts],
                "weeks": [b - a for a, b in zip(starts, ends)],
                "weekly_amount": means,
                "shift": [None, *(b - a for a, b in zip(means, means[1:]))][: len(starts)],
            }
        )

    return weekly.groupBy("store_code").applyInPandas(levels, LEVELS_SCHEMA)


def run_store_sales_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales levels of every store in ``tables_dir``."""
    return store_sales_change_points(read_priced_sales(spark, tables_dir))
