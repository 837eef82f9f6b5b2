"""The operations applied to whole tables, with production parameters.

Every ``run_`` function takes ``(spark, tables_dir)``, where ``tables_dir``
holds the Parquet tables; the others take the documents themselves. All return
one row per row of the table they work on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.llm.benchmark_overlap import benchmark_overlap
from konbini.llm.exact_copies import exact_copies
from konbini.llm.host_trust import url_verdicts
from konbini.llm.merkle_manifest import folded_root, merkle_manifest, row_digest
from konbini.llm.page_text import main_text
from konbini.llm.quality_trees import quality_model
from konbini.llm.secret_scan import SECRET_RULES, secret_spans
from konbini.llm.simhash import simhash_groups
from konbini.llm.source_mix import source_mix, word_count
from konbini.llm.toxicity import toxicity_model
from konbini.llm.vector_links import vector_links
from konbini.llm.warc_archive import archived_records, write_archive
from konbini.llm.word_runs import word_runs
from konbini.sources.workspace import fresh_folder

#: Hosts and path starts with a known verdict.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels are kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def run_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reads the records back. Pages without an id make up one record without one."""
    pages, archive = _table(spark, tables_dir, "pages"), fresh_folder(spark, "page-archive")
    write_archive(pages, archive, "page_id", "url", F.encode("html", "UTF-8"))
    return archived_records(spark, archive).select(
        F.col("record_id").try_cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def run_vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate links and groups of all embeddings at a cosine of 0.95."""
    linked = vector_links(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", cosine=0.95)
    kept = (F.col("id") == F.col("component")).alias("kept")
    return linked.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def run_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: how many of each basic kind, and where."""
    basic = SECRET_RULES[:3]

    def span(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"], s["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = _table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["rule"] < len(basic))
    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in basic],
        F.sha2(F.array_join(F.transform(base, span), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", span), ",").alias("spans"),
    )


def run_document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten or more benchmark words."""
    overlap = benchmark_overlap(_table(spark, tables_dir, "benchmark"), "item_id", "text")
    found = _table(spark, tables_dir, "documents").select("doc_id", overlap(F.col("text")).alias("o"))
    return found.select(
        "doc_id",
        "o.n_words",
        "o.n_hit",
        F.size("o.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256"),
        (F.col("o.n_hit") > 0).alias("contaminated"),
    )


def run_document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(_table(spark, tables_dir, "documents"), "doc_id", "text", shingle_words=3)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def run_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; labels of held-out documents are not learned from."""
    held_out = _held_out(5, 0)
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").where(~held_out)
    toxicity = toxicity_model(docs, labels, "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3, 1, ... takes from every document."""
    weight = (F.col("place") - 1) % 3 + 1
    docs = _table(spark, tables_dir, "documents")
    mix = source_mix(docs, "doc_id", "source", word_count(F.col("text")), weight, max_repeats=3)
    return mix.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; labels of held-out documents are not learned from."""
    held_out = _held_out(4, 2)
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").where(~held_out)
    quality = quality_model(docs, labels, "doc_id", "text", "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def run_page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def run_page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page, by its url and the trust in its host."""
    pages = _table(spark, tables_dir, "pages")
    return url_verdicts(pages, "page_id", "url", "html", URL_RULES).withColumnRenamed("id", "page_id")


def run_document_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts of every document, and whether it is the one to keep."""
    copies = exact_copies(_table(spark, tables_dir, "documents"), "doc_id", "text")
    return copies.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def document_word_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words every document has, its longest one, and digests of all runs and of the text without repeats.

    Of equally long runs the first counts, then that of the smallest period.
    """
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        "top.length",
        (-F.col("top.col3")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_manifest_check(docs: DataFrame, n_chars_now: Column) -> DataFrame:
    """A Merkle manifest of the documents by language, and whether each one still belongs to it with ``n_chars_now``."""

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), digest(n_chars_now).alias("leaf_now"))
    manifest = merkle_manifest(rows, "lang", "doc_id", F.col("leaf"))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return manifest.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded_root(F.col("row.leaf_now"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
