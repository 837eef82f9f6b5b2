"""Exact copies, word runs and the row manifest, against brute force."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from konbini.llm.exact_copies import chunk_part, exact_copies
from konbini.llm.merkle_manifest import folded_root, merkle_manifest, row_digest
from konbini.llm.table_queries import document_word_runs, run_document_exact_copies
from konbini.llm.word_runs import periodic_runs, text_runs


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.binary(max_size=60), st.integers(1, 9))
def test_parts_of_chunks_add_up_to_the_whole(text, size):
    prime = 1_000_003
    parts = [chunk_part(text[at : at + size], max(len(text) - at - size, 0), prime) for at in range(0, len(text), size)]
    assert sum(parts) % prime == chunk_part(text, 0, prime)


# With 2 and 3 as primes nearly all texts of one length share a fingerprint, so the work has to start over.
@pytest.mark.parametrize("primes", [None, [2, 3, 10**33 - 9]])
def test_exact_copies_of_odd_rows(spark, primes):
    long = "kopieën " * 40
    texts = {1: "ab", 2: "ba", 3: "ab", 4: None, 5: "", 6: long, 7: long[:-1] + "x", 8: long, 9: "x" + long[1:], 10: " "}
    rows = [*texts.items(), (None, "no id"), (None, "no id"), (3, "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(0)).withColumn("row", F.lit(0))
    found = exact_copies(docs, "doc_id", "text", chunk_bytes=16, primes=primes).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    want = [(doc_id, max(groups[text or ""], key=lambda i: i or 0), len(groups[text or ""]), _sha(text or "")) for doc_id, text in rows]
    assert sorted(map(repr, want)) == sorted(repr((r["id"], r["keep_id"], r["group_size"], r["sha256"])) for r in found)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["id"] == r["keep_id"] for r in kept)
    assert exact_copies(docs.limit(0), "doc_id", "text").collect() == []


def test_copies_that_no_given_prime_tells_apart_are_refused(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "c")], "doc_id long, text string")
    with pytest.raises(ValueError, match="share a fingerprint"):
        exact_copies(docs, "doc_id", "text", primes=[2])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copies_of_all_documents(spark, data_dir, folder):
    texts = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[text or ""].append(doc_id)
    want = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), _sha(t or "")) for i, t in texts}
    found = run_document_exact_copies(spark, f"{data_dir}/{folder}")
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == want and len(want) == len(texts)


def _runs_by_all_lags(words):
    found = {}
    for lag in range(1, len(words)):
        at = lag
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - lag]:
                at += 1
            if at - first + lag >= max(6, 4 * lag) and at > first:
                found.setdefault((first - lag, at - first + lag), lag)
            at += at == first
    return sorted(((*place, lag) for place, lag in found.items()), key=lambda run: (run[0], run[2]))


_phrases = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 7)), max_size=6)


@settings(max_examples=500)
@given(_phrases)
def test_runs_equal_those_found_lag_by_lag(phrases):
    words = [word for phrase, times in phrases for word in phrase * times]
    assert periodic_runs(np.array(words, np.int64)) == _runs_by_all_lags(words)


def test_one_word_said_very_often_takes_seconds():
    assert text_runs(b"no " * 200_000) == ([(0, 200_000, 1)], b"no")


def test_document_runs_report(spark):
    texts = ["x a b a b a b a b y", "u u u u u u v w v w v w v w", "plain text", "", None, " \n\t "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = {r["doc_id"]: tuple(r)[1:] for r in document_word_runs(docs).collect()}
    assert found[0] == (1, 1, 8, 2, 4000, _sha("1,8,2\n"), _sha("x a b y"))
    assert found[1] == (2, 6, 8, 2, 4000, _sha("0,6,1\n6,8,2\n"), _sha("u v w"))
    assert found[2] == (0, None, None, None, None, _sha(""), _sha("plain text"))
    assert found[3] == found[4] == found[5] == (0, None, None, None, None, _sha(""), _sha(""))
    assert document_word_runs(docs.limit(0)).collect() == []


def _tree(nodes, fanout):
    """The root over ``nodes`` and each one's proof."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place // fanout * fanout
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + fanout])))
            places[i] = place // fanout
        nodes = [_sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout):
    rows = [("en", i) for i in range(11)] + [(None, 5), ("de", 3), ("de", 2), ("é", None), ("é", 1), ("é", 1), ("z", 9)]
    groups = defaultdict(list)
    for name, i in rows:
        groups[name].append((i is not None, i or 0, _sha(str(i))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names]
    root, upper = _tree([subroot for subroot, _ in trees], fanout)
    want = [
        (name, leaf, subroot, root, lower + above)
        for name, (subroot, proofs), above in zip(names, trees, upper)
        for (*_, leaf), lower in zip(sorted(groups[name]), proofs)
    ]
    docs = spark.createDataFrame(rows, "lang string, doc_id long").repartition(3)
    leaf = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), 256)
    found = merkle_manifest(docs.withColumn("tree", F.lit(1)), "lang", "doc_id", leaf, fanout)
    tampered = F.sha2(F.lit("another row"), 256)
    checked = found.withColumn("same", folded_root(F.col("leaf"), F.col("proof"))).withColumn("other", folded_root(tampered, F.col("proof")))
    checked = checked.collect()
    assert all(r["same"] == r["root"] != r["other"] for r in checked)
    as_rows = [(r["row"]["lang"], r["leaf"], r["subroot"], r["root"], [tuple(step) for step in r["proof"]]) for r in checked]
    assert sorted(map(repr, as_rows)) == sorted(map(repr, want))


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([("a", 1, "é")], "lang string, doc_id long, text string")
    digest = row_digest(F.col("doc_id"), F.lit(None), F.col("text"))
    (only,) = merkle_manifest(docs, "lang", "doc_id", digest).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == _sha("1:1-2:é") and only["proof"] == []
    assert merkle_manifest(docs.limit(0), "lang", "doc_id", digest).collect() == []
