"""Loading jobs: raw tables into a namespace, the seller history seed, CSV round trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import RAW_TABLES, raw_schema, read_raw, store_table, warehouse_root
from marketlens.sources.raw import conform
from marketlens.sources.csv import normalize_headers, read_csv, write_csv

RAW_NAMESPACE = "raw"
SEED_NAMESPACE = "seeds"


def overwrite_table(df: DataFrame, namespace: str, name: str, root: str | None = None) -> str:
    """Create the namespace if absent and replace the table's rows and schema; SQL sees it by name.

    Returns the folder of the new copy.
    """
    return store_table(df, namespace, name, root)


def load_raw(
    spark: SparkSession,
    source: str,
    tables: tuple[str, ...] = RAW_TABLES,
    namespace: str = RAW_NAMESPACE,
    fmt: str = "parquet",
    target_root: str | None = None,
) -> DataFrame:
    """Load each raw table with its declared schema into ``namespace``.

    Files are ``<source>/<table>.parquet`` or, with ``fmt="csv"``, CSV
    folders ``<source>/<table>``. Header names match regardless of case and
    are stored in lower case; values are stored unchanged. Tables are
    replaced one at a time and the first failure raises, leaving the tables
    loaded before it replaced. Returns rows and columns per table; counts
    come from the written files.
    """
    report = []
    for name in tables:
        if fmt == "csv":
            df = read_csv(spark, f"{source.rstrip('/')}/{name}", raw_schema(name))
        else:
            # the files' own schema, so that a missing column raises instead of loading as NULLs
            df = conform(spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet"), name)
        path = overwrite_table(normalize_headers(df), namespace, name, target_root)
        rows = spark.read.parquet(path).count()
        report.append((name, rows, len(df.columns)))
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_count int")


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the ten raw tables into the raw namespace and report rows and columns."""
    return load_raw(spark, root)


def load_seed(spark: SparkSession, root: str, namespace: str = SEED_NAMESPACE) -> DataFrame:
    """Publish the seller location change log as the typed seed table."""
    seed = read_raw(spark, root, "seller_location_history")
    path = overwrite_table(seed, namespace, "seller_location_history")
    return spark.read.parquet(path)


def load_seller_history_seed(spark: SparkSession, root: str) -> DataFrame:
    """The seller location change log loaded as the seed table."""
    return load_seed(spark, root)


def csv_round_trip(spark: SparkSession, root: str, export_root: str | None = None) -> DataFrame:
    """Export every raw table to CSV, load it back with its schema, and compare.

    ``mismatched_rows`` counts loaded rows without an equal source row
    (multisets, NULLs equal, empty source text read as NULL).
    """
    export_root = export_root or f"{warehouse_root(spark)}/exports/csv"
    parts = []
    for name in RAW_TABLES:
        source = read_raw(spark, root, name)
        path = f"{export_root}/{name}"
        write_csv(source, path)
        loaded = read_csv(spark, path, raw_schema(name))
        expected = source.select(
            *[
                F.when(F.col(f.name) != F.lit(""), F.col(f.name)).alias(f.name)
                if f.dataType.simpleString() == "string"
                else F.col(f.name)
                for f in source.schema.fields
            ]
        )
        src_n = source.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
        load_n = loaded.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
        bad_n = (
            loaded.exceptAll(expected).agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
        )
        parts.append(
            src_n.alias("s").join(load_n.alias("l"), "_k").join(bad_n.alias("b"), "_k").select(
                F.lit(name).alias("table_name"),
                F.col("s.n").alias("source_rows"),
                F.col("l.n").alias("loaded_rows"),
                F.col("b.n").alias("mismatched_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def csv_round_trip_load(spark: SparkSession, root: str) -> DataFrame:
    """CSV export and reload of every raw table, with row and mismatch counts."""
    return csv_round_trip(spark, root)
