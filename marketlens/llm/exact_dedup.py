"""Exact deduplication that takes frequent texts out before the shuffle.

Texts are equal when they match without white space. A few texts may make up
much of a corpus, and grouping by text would send all their copies to one task.
Misra-Gries counters find, in one pass and bounded memory, every digest above a
given share of the rows. Those candidates are counted exactly, and the winners
of the verified ones (at most ``1 / share`` rows) are broadcast, so that their
copies are decided where they are read. All other groups are small and are
shuffled by digest as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: A digest held by more than this share of the rows counts as frequent.
FREQUENT = 0.001


def _best() -> Column:
    """Of equal texts the longest stays, on equal length the one with the smallest id."""
    return F.max(F.struct(F.col("_chars"), (-F.col("_id")).alias("_low"), F.col("_id")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: float = FREQUENT) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    NULL counts as an empty text; white space is ``[\\x20\\x09-\\x0D]``. Ids
    are integers and should be unique: rows that repeat the winning id are all
    marked as kept. A NULL id loses to any other and is never kept.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = stored(
        docs.select(
            F.col(id_col).cast("long").alias("_id"),
            F.length(text).cast("long").alias("_chars"),
            F.sha2(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "").cast("binary"), 256).alias("text_sha256"),
        ),
        "text-digests",
    )
    candidates = keyed.stat.freqItems(["text_sha256"], frequent).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    least = keyed.agg((F.count("*") * frequent).alias("_least"))
    # no more candidates than counters, and fewer than 1 / share pass the count
    winners = stored(
        keyed.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256").agg(_best()["_id"].alias("keep_id"), F.count("*").alias("group_size"))
        .join(F.broadcast(least), F.col("group_size") > F.col("_least")).drop("_least"),
        "frequent-texts",
    )
    hot = keyed.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    cold = (
        keyed.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
        .withColumns({"keep_id": _best().over(group)["_id"], "group_size": F.count("*").over(group)})
    )
    return hot.unionByName(cold.select(hot.columns)).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.coalesce(F.col("_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")
