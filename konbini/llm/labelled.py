"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, max_rows: int
) -> DataFrame:
    """``(place, text, label)`` of at most ``max_rows`` documents with label 0 or 1.

    The labels are cut to those whose ids hash lowest before they meet the
    documents, so the texts are read once and not shuffled. ``text`` is
    UTF-8; a null text stays null. The order is the same in every run.
    """
    place = F.xxhash64(F.col(id_column).cast("string"))
    chosen = (
        labels.where(F.col(label_column).isin(0, 1))
        .select(place.alias("place"), F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .orderBy("place", "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.encode(text_column, "UTF-8").alias("text"))
    # At most max_rows labels are broadcast.
    return (
        texts.join(F.broadcast(chosen), "id").select("place", "text", "label").orderBy("place", "text", "label").limit(max_rows)
    )
