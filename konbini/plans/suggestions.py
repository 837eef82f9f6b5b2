"""Further products to offer with a basket.

What sells together is summed up in a matrix: how often a product is bought,
given another one in the basket. A few factors per product, from its singular
value decomposition, keep what the matrix says in general and leave out the
chance of single receipts. One product of each receipt is held out, so that
suggestions can be compared with what people really bought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from konbini.plans.market_basket import baskets
from konbini.sources import fresh_folder, read_pos_lines, save_table

SUGGESTIONS_SCHEMA = "receipt_id string, held_out string, suggestions array<string>"


def hold_out(receipts: DataFrame) -> DataFrame:
    """``(receipt_id, held_out, basket)``: receipts with one of their products set aside.

    It is the one with the smallest MD5 of receipt number and name, so that
    reruns agree. A single product stays in the basket.
    """
    marked = F.transform("items", lambda item: F.struct(F.md5(F.concat("receipt_id", item)), item.alias("item")))
    held_out = F.when(F.size("items") > 1, F.array_min(marked)["item"])
    split = receipts.withColumn("held_out", held_out)
    basket = F.filter("items", lambda item: ~item.eqNullSafe(F.col("held_out")))
    return split.select("receipt_id", "held_out", basket.alias("basket"))


def product_factors(split: DataFrame, products: DataFrame, rank: int, prior: int, rounds: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Two arrays with a row per product, by ``id``: what it calls for in a basket, and what it answers to.

    Their product is about the share of a product's baskets that hold the other
    one, taking ``prior`` more baskets without it into account.

    The factors are found by subspace iteration: the tasks multiply the rows of
    the matrix with a few columns, which are then made orthogonal again.
    """
    first = split.select("basket", F.explode("basket").alias("a"))
    pairs = first.select("a", F.explode(F.filter("basket", lambda b: b != F.col("a"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("both"))
    a = products.select(F.col("item_name").alias("a"), F.col("id").alias("row"))
    b = products.select(F.col("item_name").alias("b"), F.col("id").alias("place"))
    rows = pairs.join(a, "a").join(b, "b").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "both"))).alias("pairs"))
    rows = rows.select("row", F.col("pairs.place").alias("places"), F.col("pairs.both").alias("both"))
    rows = save_table(rows, fresh_folder(split.sparkSession, "product_pairs"))
    sold = products.select("id", "baskets").toPandas().sort_values("id")["baskets"].to_numpy(dtype=float)

    def times(columns: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = [both @ columns[places] for places, both in zip(batch["places"], batch["both"])]
                yield pd.DataFrame({"row": batch["row"], "values": values})

        product = np.zeros_like(columns)
        found = rows.mapInPandas(multiply, "row int, values array<double>").toPandas()
        if len(found):
            product[found["row"]] = np.stack(found["values"])
        return product

    # Pairs count the same both ways, so one table serves the matrix of shares and its transpose.
    weights = 1 / (sold + prior)[:, None]
    answers = np.random.default_rng(0).standard_normal((len(sold), min(rank, len(sold))))
    for _ in range(rounds):
        answers, _ = np.linalg.qr(times(weights**2 * times(answers)))
    return weights * times(answers), answers


def basket_suggestions(lines: DataFrame, k: int = 10, rank: int = 16, prior: int = 300) -> DataFrame:
    """``k`` products for each receipt that aren't in its basket, best first.

    A product's score is the sum, over the basket, of the share of baskets with
    it. ``prior`` further baskets, filled by popularity alone, keep rare
    products from calling for whatever was bought with them once. What is held
    out is never learned from.

    The model is ``2 * rank`` numbers a product. It goes to every task, so its
    size is bound by the catalogue, not by the sales: 0.3 GB for a million products.
    """
    spark = lines.sparkSession
    split = save_table(hold_out(baskets(lines)), fresh_folder(spark, "held_out"))
    held = split.select(F.explode("basket").alias("item_name"), F.lit(1).alias("n"))
    unseen = split.where("held_out IS NOT NULL").select(F.col("held_out").alias("item_name"), F.lit(0).alias("n"))
    products = held.unionByName(unseen).groupBy("item_name").agg(F.sum("n").alias("baskets"))
    products = products.withColumn("id", F.row_number().over(Window.orderBy("item_name")) - 1)
    products = save_table(products, fresh_folder(spark, "products"))
    calls, answers = product_factors(split, products, rank, prior)
    catalogue = products.toPandas().sort_values("id")
    names = catalogue["item_name"].to_numpy(dtype=object)
    sold = catalogue["baskets"].to_numpy(dtype=float)
    popularity = sold / max(sold.sum(), 1.0)
    trust_in_popularity = prior / (sold + prior)
    at_once = max(1, 2**22 // max(len(names), 1))

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = pd.Index(names)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.iloc[start : start + at_once]
                sizes = part["basket"].map(len).to_numpy()
                items = places.get_indexer(np.concatenate(part["basket"].to_list()))
                firsts = np.cumsum(sizes) - sizes
                scores = np.add.reduceat(calls[items], firsts) @ answers.T
                scores += np.add.reduceat(trust_in_popularity[items], firsts)[:, None] * popularity
                scores[np.repeat(np.arange(len(part)), sizes), items] = -np.inf
                best = np.argpartition(-scores, min(k, len(names)) - 1, axis=1)[:, :k]
                best_scores = np.take_along_axis(scores, best, axis=1)
                order = np.lexsort((best, -best_scores))
                suggestions = [list(names[b[o][s[o] > -np.inf]]) for b, s, o in zip(best, best_scores, order)]
                yield part[["receipt_id", "held_out"]].assign(suggestions=suggestions)

    return split.mapInPandas(suggest, SUGGESTIONS_SCHEMA)


def run_basket_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for every receipt in ``tables_dir``."""
    return basket_suggestions(read_pos_lines(spark, tables_dir))
