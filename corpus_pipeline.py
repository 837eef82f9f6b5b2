"""Prepare a training corpus from the ``documents`` table, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``.
``run`` applies all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.llm.benchmark_overlap import benchmark_overlap
from konbini.llm.lineage import settled
from konbini.llm.secret_scan import redacted
from konbini.llm.simhash import simhash_groups
from konbini.llm.source_mix import source_mix, word_count
from konbini.llm.toxicity import toxicity_model
from konbini.sources.workspace import fresh_folder, save_table

#: A benchmark passage of so many words makes a document unfit, and so does a whole item that is shorter.
LEAK_WORDS = 10
#: Items of fewer words are not looked for: clean documents share passages of up to four words with benchmarks.
LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model learned from the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    toxicity = toxicity_model(docs, labels, "doc_id", "text", "toxic")
    return docs.where(toxicity(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if none has an id.

    Ids may repeat or be missing, so the rows are numbered first. The numbers
    are written, as they could differ when computed again.
    """
    rows = settled(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash_groups(rows.withColumn("_place", place), "_place", "text", shingle_words=3)
    return rows.join(groups.where("id._row <> component._row").select("id._row"), "_row", "left_anti").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold neither ``LEAK_WORDS`` words in a row from a benchmark item nor a whole shorter item.

    Items of fewer than ``LEAST_ITEM_WORDS`` words don't count.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    overlap = benchmark_overlap(benchmark, "item_id", "text", window=LEAK_WORDS, least_words=LEAST_ITEM_WORDS)
    return docs.where(overlap(F.col("text"))["n_hit"] == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret and ``n_chars`` counted anew."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("bigint"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, one row per copy, numbered from 1 in ``copy_number``.

    Sources weigh 1, 2 and 3 in turn by name. A document without an id is
    taken once.
    """
    weight = (F.col("place") - 1) % 3 + 1
    mix = source_mix(docs, "doc_id", "source", word_count(F.col("text")), weight)
    mix = mix.groupBy(F.col("id").alias("doc_id")).agg(F.max("copies").alias("copies"))
    copies = F.array_repeat(F.lit(0), F.coalesce(mix["copies"], F.lit(1)).cast("int"))
    numbered = F.explode(F.transform(copies, lambda _, i: i + 1)).alias("copy_number")
    kept = [docs[c] for c in docs.columns if c != "copy_number"]
    return docs.join(mix, docs["doc_id"] == mix["doc_id"], "left").select(*kept, numbered)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), fresh_folder(spark, f"corpus-{name}"))
    return docs
