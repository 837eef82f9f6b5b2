"""Near-duplicate texts and vectors, and components, against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from konbini.llm import components, simhash
from konbini.llm.components import connected_components
from konbini.llm.lineage import settled
from konbini.llm.simhash import fingerprint_links, simhash_groups, text_fingerprint
from konbini.llm.vector_links import _BlockJoin, vector_links


def _components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(300, i) for i in range(200, 260)]
    links = [*chain, *star, (5, 5), (7, 6), (6, 7), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(100, 141)} | {i: 200 for i in [*range(200, 260), 300]} | {5: 5, 6: 6, 7: 6}
    assert {r["node"]: r["component"] for r in found} == want and len(found) == len(want)


def test_a_long_chain_takes_few_passes(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "settled", lambda df: written.append(1) or settled(df))
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.where("component = 0").count() == found.count() == 1001
    assert (len(written) - 3) / 3 <= 15  # each pass writes three tables, all passes together three more


def test_fingerprint_counts_shingles_with_repeats():
    text = "A b  c\tA b c a"
    words = text.lower().split()
    votes = np.zeros(64)
    for i in range(len(words) - 2):
        h = xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        votes += [(h >> bit) & 1 for bit in range(64)]
    want = sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(words) - 2)
    assert text_fingerprint(text.encode()) % (1 << 64) == want
    assert text_fingerprint(None) == text_fingerprint(b" \n") == 0


def test_links_connect_what_is_within_two_bits(spark):
    rng = np.random.default_rng(5)
    prints = {0, -1, -(1 << 63)}
    for _ in range(60):
        base = int(rng.integers(-(1 << 63), 1 << 63))
        for flips in rng.integers(0, 64, (4, int(rng.integers(1, 5)))):
            near = base % (1 << 64)
            for bit in flips:
                near ^= 1 << int(bit)
            prints.add(near - (1 << 64) if near >> 63 else near)
    prints = sorted(prints)
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 2]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    place = {p: i for i, p in enumerate(prints)}
    assert all(((r["a"] ^ r["b"]) % (1 << 64)).bit_count() <= 2 for r in links)
    assert _components(len(prints), [(place[r["a"]], place[r["b"]]) for r in links]) == _components(len(prints), pairs)


def test_simhash_groups_of_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text), (2, text.upper()), (9, None), (8, " "), (7, "other words entirely here"), (7, "other words entirely here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit(1)).withColumn("component", F.lit(1))
    found = [(r["id"], r["component"]) for r in simhash_groups(docs, "doc_id", "text").collect()]
    assert sorted(found) == [(2, 2), (3, 2), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert simhash_groups(docs.limit(0), "doc_id", "text").collect() == []


def test_grouping_broadcasts_no_table(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return settled(df)

    monkeypatch.setattr(components, "settled", noted)
    monkeypatch.setattr(simhash, "settled", noted)
    docs = spark.range(40).select("id", F.concat(F.lit("one two three four five six "), F.col("id") % 9).alias("text"))
    noted(simhash_groups(docs, "id", "text"))
    noted(connected_components(docs.select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def _brute(rows, cosine):
    usable = [i for i, (_, v) in enumerate(rows) if v and any(v) and all(x is not None and np.isfinite(x) for x in v)]
    unit = np.array([rows[i][1] for i in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= cosine
    links = [(usable[a], usable[b]) for a, b in zip(*np.nonzero(close)) if a != b]
    groups = _components(len(rows), links)
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if groups[i] == g) for g in groups}
    return sorted((rows[i][0], sum(a == i for a, _ in links), smallest[groups[i]]) for i in range(len(rows)))


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    near = centres[rng.integers(0, 30, 250)] + rng.normal(size=(250, 8)) * 0.12
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(near)]
    rows += [(1000 + i, rows[0][1]) for i in range(5)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [1.0, None] * 4), (2003, [float("nan")] * 8), (2004, [])]
    vectors = spark.createDataFrame(rows, "id long, v array<float>").withColumn("vector", F.lit("clash"))
    found = vector_links(vectors, "id", "v", 0.95).collect()
    assert sorted((r["id"], r["n_links"], r["component"]) for r in found) == _brute(rows, 0.95)
    assert vector_links(vectors.limit(0), "id", "v").collect() == []


@pytest.mark.parametrize("split", [0, 700])
def test_descent_over_intervals_finds_every_link(split):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(1500, 4))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    order = np.lexsort(np.floor(rows[:, :2] / 0.3).T)
    rows = np.concatenate([rows[order][:split], rows[order][split:]])
    join = _BlockJoin(rows, rows[:, :2], np.ones(len(rows), np.int64), 0.99)
    join.join((0, split or 1500), (split, 1500))
    close = rows @ rows.T >= 0.99
    np.fill_diagonal(close, False)
    if split:
        close[:split, :split] = close[split:, split:] = False
    assert (join.links == close.sum(axis=1)).all()
