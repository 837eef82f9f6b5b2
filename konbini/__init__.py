"""konbini: point-of-sale sales reports for convenience stores, on Spark.

Receipt lines are loaded into typed DataFrames (from Parquet or from
headerless POS text) and reported as units and revenue by product, date,
weekday, hour, buyer group and store location, average spend per receipt,
and what else is bought together with a chosen category.
"""

__version__ = "0.1.0"
