"""Products that sell more when another product's price rises."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.sources import read_priced_sales

SUBSTITUTES_SCHEMA = "category_name string, item_name string, dearer_item string, elasticity double, certainty double"


def price_effects(units: np.ndarray, prices: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """How each product's units respond to each product's price, and that divided by its standard error.

    Both arguments have a row per week and a column per product. Entry ``[a, b]``
    of the results is the elasticity of b's units to a's price. The mean of all products is taken off each week, so
    that seasons don't count as effects. That mean falls when a gets dearer and
    sells less, which looks like a gain of all others. So effects are counted from
    the median effect that a's price has on them. Prices that never change have none.
    """
    sold = np.log(np.maximum(units, 0) + 0.5)  # a week may hold no units, or only returns
    sold = sold - sold.mean(axis=1, keepdims=True)
    sold = sold - sold.mean(axis=0)
    changes = np.log(prices) - np.log(prices).mean(axis=0)
    squares = changes.T @ changes
    inverse = np.linalg.inv(squares + ridge * np.eye(len(squares)))
    effects = inverse @ changes.T @ sold
    others = effects[~np.eye(len(effects), dtype=bool)].reshape(len(effects), -1)
    beyond = effects - np.median(others, axis=1, keepdims=True)
    freedom = len(units) - 1 - np.trace(inverse @ squares)
    noise = ((sold - changes @ effects) ** 2).sum(axis=0) / max(freedom, 1)
    errors = np.sqrt(np.outer(np.diag(inverse @ squares @ inverse), noise))
    return beyond, np.divide(beyond, errors, out=np.zeros_like(beyond), where=(errors > 1e-9) & (freedom >= 1))


def item_substitutes(sales: DataFrame, least_certainty: float = 4.0, ridge: float = 0.001) -> DataFrame:
    """Pairs of a category where ``item_name`` sells more if ``dearer_item``'s price rises.

    ``elasticity`` is the gain in units beyond that of the category's typical
    product: 0.5 means about 5% more units for a price 10% higher. In a category of
    two products there is no typical other one, so it has no pairs.
    ``certainty`` is that in standard errors; at 4, chance brings up one in
    some ten thousand pairs. The effects of all prices of a category are sought
    together, by ridge regression over whole weeks.

    Sales are summed up by product and week first, with the median price, so
    that markdowns of single lines don't count. A category is then a row per
    product and week, and its products are compared in one task. Products with
    no units left after returns, or never priced above zero, are left out.
    """
    dates = sales.agg(F.min("sale_date").alias("_from"), F.max("sale_date").alias("_to"))
    week = F.date_trunc("week", "sale_date").cast("date")
    whole = (week >= dates.select("_from").scalar()) & (F.date_add(week, 6) <= dates.select("_to").scalar())
    price = F.median(F.when(F.col("unit_price") > 0, F.col("unit_price")))
    weekly = sales.where(whole).groupBy("category_name", "item_name", week.alias("week"))
    weekly = weekly.agg(F.sum("quantity").cast("double").alias("units"), price.alias("price"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="week", columns="item_name", values=["units", "price"]).astype(float).sort_index()
        units, prices = table["units"].fillna(0.0), table["price"].ffill().bfill()
        usable = (units.sum() > 0) & prices.notna().all()
        names = units.columns[usable].to_numpy(dtype=object)
        if len(names) < 2:
            return pd.DataFrame(columns=["category_name", "item_name", "dearer_item", "elasticity", "certainty"])
        effects, certainty = price_effects(units.loc[:, usable].to_numpy(), prices.loc[:, usable].to_numpy(), ridge)
        np.fill_diagonal(certainty, 0)
        dearer, gaining = np.nonzero(certainty >= least_certainty)
        return pd.DataFrame(
            {
                "category_name": rows["category_name"].iloc[0],
                "item_name": names[gaining],
                "dearer_item": names[dearer],
                "elasticity": effects[dearer, gaining],
                "certainty": certainty[dearer, gaining],
            }
        )

    return weekly.groupBy("category_name").applyInPandas(compare, SUBSTITUTES_SCHEMA)


def run_item_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The substitutes among the products sold in ``tables_dir``."""
    return item_substitutes(read_priced_sales(spark, tables_dir))
