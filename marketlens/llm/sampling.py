"""Bounded training samples that do not depend on how a table is partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, each: int = 0) -> DataFrame:
    """Texts of at most ``limit`` rows of ``labels`` (``doc_id``, ``label``), chosen by a hash of the id and stored.

    Rows without an id or label are left out. With ``each``, the first so many
    rows of every label are added where the others lack them. Rows are counted
    first, and only those with a hash low enough for the wanted number are
    ordered, so no task receives more than a small multiple of the sample. Ids
    should be unique.
    """
    known = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    digest = F.xxhash64(F.col("doc_id").cast("string"))
    order = digest, F.col("doc_id")

    def low(wanted: int, rows: Column) -> Column:
        """Whether a row's place among all hashes leaves about ``wanted`` rows, and some to spare."""
        return digest.cast("double") / 2.0**64 + 0.5 <= (1.2 * wanted + 200) / rows

    chosen = known.where(low(limit, F.lit(max(1, known.count())))).orderBy(*order).limit(limit)
    if each:
        sizes = known.groupBy("label").agg(F.count("*").alias("_rows"))
        number = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        first = known.join(sizes, "label").where(low(each, F.col("_rows"))).select("doc_id", "label", number.alias("_number"))
        chosen = chosen.union(first.where(F.col("_number") <= each).drop("_number")).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `limit` rows and `each` a label at most
    return stored(texts, "labelled-texts")
