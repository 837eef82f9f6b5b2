"""Archives, source mixes, url verdicts and the corpus pipeline."""

import hashlib
from base64 import b32encode

import corpus_pipeline
from pyspark.sql import functions as F

from konbini.llm.host_trust import host_trust, url_verdicts
from konbini.llm.source_mix import source_mix, word_count
from konbini.llm.warc_archive import archived_records, read_archive, write_archive


def test_archive_round_trip(spark, tmp_path):
    mark = "WARC/1.1\r\nWARC-Type: response\r\n\r\n"
    payloads = {1: b"same", 2: b"same", 3: None, 4: b"", 5: mark.encode() * 9 + b"WARC/1.1", 6: bytes(range(256)) * 40, 7: b"\r\n\r\n"}
    rows = [(i, f"http://h/{i} WARC/1.1\r\nx" if i != 3 else None, data) for i, data in payloads.items()]
    rows = spark.createDataFrame(rows + rows[-2:], "id long, uri string, body binary").withColumn("digest", F.lit("clash"))
    write_archive(rows, f"{tmp_path}/a", "id", "uri", F.col("body"), chunk_bytes=1000)
    found = {int(r["record_id"]): r for r in archived_records(spark, f"{tmp_path}/a").collect()}
    assert sorted(found) == sorted(payloads)
    for i, data in payloads.items():
        want = b32encode(hashlib.sha1(data or b"").digest()).decode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data or b""), want)
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: "1", 4: "3"}
    chunks = read_archive(spark, f"{tmp_path}/a").where("record_id = '5'").orderBy("chunk").collect()
    assert b"".join(bytes(c["data"]) for c in chunks) == payloads[5]
    write_archive(rows.limit(0), f"{tmp_path}/none", "id", "uri", F.col("body"))
    assert archived_records(spark, f"{tmp_path}/none").collect() == []


def test_source_mix_reaches_its_targets(spark):
    rows = [(i, "abc"[i % 3], " ".join(["w"] * (i * 37 % 400))) for i in range(900)]
    rows += [(1000 + i, None, "one two three") for i in range(40)] + [(2000, "d", None), (2001, "a", "")]
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumn("copies", F.lit("clash"))
    weight = (F.col("place") - 1) % 3 + 1

    def take():
        return sorted(map(tuple, source_mix(docs, "id", "source", word_count(F.col("text")), weight).collect()))

    found, source = take(), {r[0]: r[1] for r in rows}
    assert found == take() and len(found) == len(rows)
    total = sum(r[1] for r in found)
    targets = {source[r[0]]: r[3] for r in found}
    # "d" has no words, and the null source can only give three times its 120.
    assert targets["d"] == 0 and targets[None] == 360
    assert abs(targets["b"] - 2 * targets["a"]) < 1e-6 and abs(sum(targets.values()) - total) < 1e-6
    for name, target in targets.items():
        taken = sum(r[1] * r[4] for r in found if source[r[0]] == name)
        assert abs(taken - target) <= 0.01 * target
    assert all(0 <= r[4] <= 3 for r in found)
    assert source_mix(docs.limit(0), "id", "source", word_count(F.col("text")), weight).collect() == []


def test_host_trust_follows_links_and_distrust_goes_back(spark):
    links = spark.createDataFrame([("good", "friend", 1), ("farm", "bad", 2)], "source string, target string, weight long")
    seeds = spark.createDataFrame([("good", 1.0, 0.0), ("bad", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"] > 0, r["distrust"] > 0) for r in host_trust(links, seeds).collect()}
    assert found == {"good": (True, False), "friend": (True, False), "bad": (False, True), "farm": (False, True)}


def test_distrust_reaches_hosts_many_links_away(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(20)], "source string, target string, weight long")
    seeds = spark.createDataFrame([("h20", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r["host"]: r["distrust"] for r in host_trust(links, seeds).collect()}
    assert len(found) == 21 and abs(found["h0"] - 0.15 * 0.85**20) < 1e-12


def test_url_verdicts(spark):
    rows = [
        (1, "http://A.Bad.net/x?q", ""),
        (2, "https://links.to/", '<a href="http://a.bad.net/y">x</a>'),
        (3, "no scheme", None),
        (4, None, ""),
        (5, "http://bad.net/ok/1", ""),
        (6, "http://notbad.net/", ""),
        (7, "http://short.to/", "<a href=//A.bad.net/y>x</a>"),
        (8, "http://inside.to/", '<a href="/x//a.bad.net/y">x</a>'),
    ]
    pages = spark.createDataFrame(rows, "id int, url string, html string").withColumn("host", F.lit("clash"))
    rules = [("bad.net/", "block"), ("bad.net/ok/", "allow")]
    found = {r["id"]: tuple(r)[1:] for r in url_verdicts(pages, "id", "url", "html", rules).collect()}
    assert found == {
        1: ("a.bad.net", "/x", "bad.net/", "block"),
        2: ("links.to", "/", None, "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("bad.net", "/ok/1", "bad.net/ok/", "allow"),
        6: ("notbad.net", "/", None, "allow"),
        7: ("short.to", "/", None, "block"),
        8: ("inside.to", "/", None, "allow"),
    }


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Made-up documents, some delivered twice or without an id.
    texts = [f"{name} one two three four five six seven eight nine ten" for name in ("first", "second", "third", "fourth")]
    rows = [(5, texts[0]), (4, texts[0]), (4, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1])]
    rows += [(7, texts[2]), (7, texts[2]), (7, texts[3]), (8, None), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(4, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, None)]
    assert found.columns == docs.columns and sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_documents_with_whole_short_benchmark_items_go(spark, tmp_path):
    # Made-up benchmark items and documents.
    long = "a b c d e f g h i j k l"
    items = [(1, "Which river runs through Vienna?"), (2, "in the end it"), (3, long), (4, None), (5, "was all the same")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "Quiz: which river runs through vienna"), (2, "which river runs through Graz"), (3, "In the end it was all the same to us")]
    rows += [(4, f"x {long[4:]} y"), (5, f"x {long[:17]} y"), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in found.collect()) == [2, 3, 5, 6, 7]


def test_pipeline_stages_on_odd_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_dir}/odd").count() == 0
    mixed = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert set(mixed.columns) == {*docs.columns, "copy_number"}
    assert 0.6 * before < mixed.select("doc_id").distinct().count() <= before
