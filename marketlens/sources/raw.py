"""Reading raw tables from a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import RAW_TABLES, raw_schema


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema.

    The declared schema is given to the reader, so no footer has to be read
    to plan the query, only the declared columns are scanned, and column
    names match regardless of case. Use :func:`conform` for files whose
    column types differ from the declared ones.
    """
    if name not in RAW_TABLES:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(raw_schema(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df`` by case-insensitive name."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in raw_schema(name).fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            raise ValueError(f"{name}: column {field.name!r} is missing")
        cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


class RawTables:
    """Lazy accessor for the raw tables under one folder; ``replaced`` holds frames to use instead of some."""

    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.replaced = replaced or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        if name in RAW_TABLES:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)
