"""Substitutes: planted pairs are found, and nothing else."""

from __future__ import annotations

import datetime

import numpy as np

from konbini.plans.substitutes import item_substitutes

SCHEMA = "category_name string, item_name string, sale_date date, unit_price long, quantity long"


def test_planted_pairs_are_found_and_no_others(spark):
    # Made-up sales of a year, many enough that chance hides no pair: in each category product 0 gains when product 1 gets dearer, and 2 when 3 does.
    random = np.random.default_rng(3)
    monday = datetime.date(2015, 1, 5)
    rows = []
    for category in ("tea", "rice", "beer"):
        steps = random.integers(5, 45, size=(8, 3))
        rises = random.choice([-0.15, 0.15, 0.25], size=(8, 3))
        for week in range(51):
            prices = 200 * np.exp((rises * (week >= steps)).sum(axis=1))
            change = np.log(prices / 200)
            units = 20000 * (1 + 0.3 * np.sin(week / 8)) * np.exp(-0.8 * change)
            units[[0, 2]] *= np.exp(1.2 * change[[1, 3]])
            sold = random.poisson(units)
            date = monday + datetime.timedelta(7 * week + 6)
            rows += [(category, f"{category}{i}", date, int(prices[i]), int(sold[i])) for i in range(8)]
            rows.append((category, f"{category}0", date - datetime.timedelta(6), int(prices[0]), 0))
    found = item_substitutes(spark.createDataFrame(rows, SCHEMA)).collect()
    pairs = {(r["item_name"], r["dearer_item"]) for r in found}
    assert pairs == {(f"{c}{a}", f"{c}{b}") for c in ("tea", "rice", "beer") for a, b in ((0, 1), (2, 3))}
    assert all(0.6 < r["elasticity"] < 1.8 for r in found)


def test_nothing_to_compare(spark):
    day = datetime.date(2015, 1, 5)
    rows = [("tea", "green", day + datetime.timedelta(d), 100, 1) for d in range(30)]
    rows += [("tea", "free", day, 0, 1), ("tea", "returned", day, 100, -1), ("rice", "a", day, 5, 1), ("rice", "b", day, 5, 2)]
    sales = spark.createDataFrame(rows, SCHEMA)
    assert item_substitutes(sales).collect() == item_substitutes(sales.limit(0)).collect() == []
