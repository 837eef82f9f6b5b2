"""Operations for preparing language-model training data with Spark.

Each module holds one operation: its general DataFrame or column function
first, with the parameters that govern it. ``konbini.llm.table_queries``
applies them to the tables ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels``.
"""
