"""Product communities: planted groups, and a local optimum on the sample tables."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np

from konbini.plans.communities import item_communities
from konbini.sources import read_pos_lines

SCHEMA = "receipt_id string, item_name string, category_name string"


def _groups(rows):
    found = defaultdict(set)
    for row in rows:
        found[row["community"]].add(row["item_name"])
    return sorted(map(sorted, found.values()))


def test_planted_groups_are_found_across_categories(spark):
    # Made-up receipts: breakfast and party products, filed under categories that mix them.
    sets = [("bread", "butter", "jam"), ("beer", "crisps", "nuts")]
    category = {"bread": "food", "crisps": "food", "nuts": "food", "butter": "other", "jam": "other", "beer": "other", "stamp": "other"}
    rows = [(f"{s[0]}{i}{a}", item, category[item]) for s in sets for i in range(5) for a, b in itertools.combinations(s, 2) for item in (a, b, a)]
    rows += [("mixed", "jam", "other"), ("mixed", "nuts", "food"), ("single", "stamp", "other"), ("single", "stamp", "other")]
    found = item_communities(spark.createDataFrame(rows, SCHEMA)).collect()
    assert _groups(found) == [["beer", "crisps", "nuts"], ["bread", "butter", "jam"], ["stamp"]]
    assert {r["item_name"]: r["receipts"] for r in found}["stamp"] == 1


def test_no_links_and_no_lines(spark):
    lines = spark.createDataFrame([("1", "tea", "a"), ("2", "tea", "b"), ("3", "tea", "b")], SCHEMA)
    found = item_communities(lines).collect()
    assert sorted((r["category_name"], r["receipts"]) for r in found) == [("a", 1), ("b", 2)]
    assert len({r["community"] for r in found}) == 2
    assert item_communities(lines.limit(0)).collect() == []


def test_no_single_move_or_join_gains_much(spark, data_dir):
    lines = read_pos_lines(spark, f"{data_dir}/sf0.01")
    found = item_communities(lines).collect()
    place = {(r["item_name"], r["category_name"]): i for i, r in enumerate(found)}
    receipts = defaultdict(set)
    for receipt, *product in lines.select("receipt_id", "item_name", "category_name").distinct().collect():
        receipts[receipt].add(place[tuple(product)])
    assert Counter(i for r in receipts.values() for i in r) == {i: r["receipts"] for i, r in enumerate(found)}

    links = np.zeros((len(found), len(found)))
    for held in receipts.values():
        held = list(held)
        links[np.ix_(held, held)] += 1
    np.fill_diagonal(links, 0)
    degrees, total = links.sum(1), links.sum()
    surplus = links / total - np.outer(degrees, degrees) / total**2

    def members(labels):
        _, numbers = np.unique(labels, return_inverse=True)
        return np.eye(numbers.max() + 1)[numbers]

    of = members([r["community"] for r in found])
    between = of.T @ surplus @ of
    by_category = members([r["category_name"] for r in found])
    assert np.trace(between) >= np.trace(by_category.T @ surplus @ by_category)
    assert 2 * (between - np.diag(np.diag(between))).max() <= 0.001
    pulls = surplus @ of
    own = (pulls * of).sum(1) - np.diag(surplus)
    assert (2 * (pulls - own[:, None]) * (1 - of)).max() <= 0.001
