"""Spelling variants of product names against a comparison of all pairs."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest

from konbini.plans.name_variants import item_name_variants, run_item_name_variants

WHITE_SPACE = {*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}


def _all_pairs(rows):
    codes = defaultdict(set)
    for name, code in rows:
        codes[name].add(code)
    fold = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"} | {c: None for c in WHITE_SPACE}
    form = {name: unicodedata.normalize("NFKC", name).translate(fold) for name in codes}
    grams = {name: {text[i : i + 2] for i in range(len(text) - 1)} for name, text in form.items()}
    found = {}
    for a, b in combinations(sorted(codes, key=str.encode), 2):
        shared, either = len(grams[a] & grams[b]), len(grams[a] | grams[b])
        if form[a] == form[b] or (either and 10 * shared >= 7 * either):
            similarity = 1.0 if form[a] == form[b] else shared / either
            found[a, b] = (similarity, len((codes[a] & codes[b]) - {None}))
    return found


def _found(df):
    return {(r["name_a"], r["name_b"]): (r["similarity"], r["shared_barcodes"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_variants_of_the_catalogue(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/pos_lines.parquet").select("item_name", "jan_code").distinct().collect()
    want = _all_pairs(map(tuple, rows))
    assert _found(run_item_name_variants(spark, f"{data_dir}/{folder}")) == want and want


def test_variants_of_odd_names(spark):
    # Invented names: width, case, blanks, single characters, empty names and exactly seven of ten shared pairs.
    names = ["Tea 500ml", "ＴＥＡ　５００ＭＬ", "TEA500ML", "é", "É", "É ", "a", "A", "", " ", "abcdefghi", "abcdefghxy", "bcabcabcab", "abcabcabca"]
    rows = [(name, str(i % 3)) for i, name in enumerate(names)] + [("TEA500ML", "0"), ("Tea 500ml", None), ("TEA500ML", None)]
    lines = spark.createDataFrame([*rows, *rows], "item_name string, jan_code string")
    want = _all_pairs(rows)
    assert _found(item_name_variants(lines)) == want
    assert want["TEA500ML", "Tea 500ml"] == (1.0, 1) and want["abcdefghi", "abcdefghxy"] == (0.7, 0)
    assert item_name_variants(lines.limit(0)).collect() == []
