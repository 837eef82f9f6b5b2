"""Product names that are probably spellings of one product.

Names are compared by their pairs of adjacent characters. Comparing all names
with each other would grow with the square of the catalogue, so they meet by
their rarest pairs only: of two names that share enough, each has one of the
other's among its first few (prefix filtering).
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.sources import fresh_folder, read_pos_lines, save_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded_name(name: Column) -> Column:
    """``name`` without differences of character width, of A to Z in upper or lower case, and of white space."""

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda n: unicodedata.normalize("NFKC", n), na_action="ignore")

    return F.regexp_replace(F.translate(composed(name), UPPER, LOWER), r"\p{IsWhite_Space}", "")


def _grams(text: str) -> Column:
    """The distinct pairs of adjacent characters in column ``text``; none if it has fewer than two characters."""
    places = F.sequence(F.lit(1), F.char_length(text) - 1)
    pairs = F.transform(places, lambda at: F.substring(F.col(text), at, F.lit(2)))
    return F.when(F.char_length(text) > 1, F.array_distinct(pairs)).otherwise(F.array().cast("array<string>"))


def _similar_forms(forms: DataFrame, least: Column) -> DataFrame:
    """``(form_a, form_b, similarity)`` of different folded forms that share at least ``least`` of their grams."""
    size = F.size("grams")
    gram = forms.select("form", size.alias("size"), F.explode("grams").alias("gram"))
    counts = gram.groupBy("gram").agg(F.count(F.lit(1)).alias("forms"))
    by_rarity = F.array_sort(F.collect_list(F.struct("forms", "gram")))
    # Forms that differ in all of so many grams share less than `least`, however alike the rest is.
    first = (F.col("size") - F.ceil(F.col("size") * least) + 1).cast("int")
    rarest = gram.join(counts, "gram").groupBy("form", "size").agg(by_rarity.alias("rarest"))
    rarest = rarest.select("form", "size", F.explode(F.slice("rarest", F.lit(1), first)["gram"]).alias("gram"))
    other = rarest.select("gram", F.col("form").alias("form_b"), F.col("size").alias("size_b"))
    close = (F.col("form_a") < F.col("form_b")) & (F.least("size", "size_b") >= F.greatest("size", "size_b") * least)
    pairs = rarest.withColumnRenamed("form", "form_a").join(other, "gram").where(close).select("form_a", "form_b").distinct()

    def side(name: str) -> DataFrame:
        return forms.select(F.col("form").alias(f"form_{name}"), F.col("grams").alias(f"grams_{name}"))

    shared = F.size(F.array_intersect("grams_a", "grams_b")).alias("shared")
    either = (F.size("grams_a") + F.size("grams_b") - F.col("shared")).alias("either")
    counted = pairs.join(side("a"), "form_a").join(side("b"), "form_b").select("form_a", "form_b", "grams_a", "grams_b", shared)
    counted = counted.select("form_a", "form_b", "shared", either).where(F.col("shared") >= F.col("either") * least)
    return counted.select("form_a", "form_b", (F.col("shared") / F.col("either")).alias("similarity"))


def item_name_variants(lines: DataFrame, similarity: str = "0.7") -> DataFrame:
    """Pairs of different product names that are alike, with the number of barcodes sold under both.

    ``similarity`` is the least share of character pairs in both names among
    those in either, as a decimal, so that it is compared exactly. Names that
    differ only in width, case or white space have similarity 1. A name without
    any character pair is like no other.
    """
    spark, least = lines.sparkSession, F.lit(Decimal(similarity))
    sold = save_table(lines.select("item_name", "jan_code").distinct(), fresh_folder(spark, "item_codes"))
    names = sold.select("item_name").distinct().where("item_name IS NOT NULL")
    names = save_table(names.withColumn("form", folded_name(F.col("item_name"))), fresh_folder(spark, "item_names"))
    forms = save_table(names.select("form").distinct().withColumn("grams", _grams("form")), fresh_folder(spark, "item_forms"))

    def side(name: str) -> DataFrame:
        return names.select(F.col("form").alias(f"form_{name}"), F.col("item_name").alias(f"name_{name}"))

    same = side("a").join(side("b"), F.col("form_a") == F.col("form_b")).where("name_a < name_b").withColumn("similarity", F.lit(1.0))
    alike = _similar_forms(forms, least).join(side("a"), "form_a").join(side("b"), "form_b")
    in_order = [F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b")]
    pairs = alike.select(*in_order, "similarity").unionByName(same.select("name_a", "name_b", "similarity"))
    pairs = save_table(pairs, fresh_folder(spark, "name_pairs"))

    codes = sold.where("jan_code IS NOT NULL")
    of_a = codes.select(F.col("item_name").alias("name_a"), "jan_code")
    of_b = codes.select(F.col("item_name").alias("name_b"), "jan_code")
    shared = pairs.join(of_a, "name_a").join(of_b, ["name_b", "jan_code"]).groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared"))
    barcodes = F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_barcodes")
    return pairs.join(shared, ["name_a", "name_b"], "left").select("name_a", "name_b", "similarity", barcodes)


def run_item_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable spellings of one product among the POS lines in ``tables_dir``."""
    return item_name_variants(read_pos_lines(spark, tables_dir))
