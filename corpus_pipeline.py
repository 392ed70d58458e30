"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, root) and returns what the next one reads. The
first four return documents with their columns unchanged; the last describes
where each document's tokens lie. Run it with ``run(spark, root)``, which keeps
every stage's result as Parquet in the folder the cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact_dedup, pseudonyms, queries, repetition, simhash
from marketlens.llm.storage import stored


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Documents whose id is not in ``removed``; those without an id stay."""
    return docs.join(removed.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop short texts and those that mostly repeat themselves."""
    verdict = "_".join(["verdict", *docs.columns])  # a name that no column has
    return repetition.with_repetition(docs, out=verdict).where(F.col(f"`{verdict}`.kept")).select(docs.columns)


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the longest of the texts that are equal apart from white space."""
    return _without(docs, exact_dedup.duplicate_groups(docs).where(~F.col("kept")))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs, shingle=3, distance=3)
    return _without(docs, found.where("doc_id <> component_id"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymize(docs, queries.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2048."""
    return queries.packed_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = queries.documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
