"""Publish everything under fixed names, for SQL users and metric jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.build import MART_NAMESPACE
from marketlens.jobs.context import Marketplace, now_utc
from marketlens.jobs.loading import RAW_NAMESPACE, load_raw
from marketlens.jobs.refresh import build_marts
from marketlens.plans import marts
from marketlens.plans.staging_views import STAGED_VIEWS_SQL
from marketlens.sources import RAW_TABLES, temporary_tables

STAGING_NAMESPACE = "staging"


def create_staged_views(spark: SparkSession, namespace: str = STAGING_NAMESPACE, raw: str = RAW_NAMESPACE) -> None:
    """Register the staged relations as lasting views over the raw tables; they store no rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for name, query in STAGED_VIEWS_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {query.format(raw=f'`{raw}`')}")


@temporary_tables()
def publish_warehouse(
    spark: SparkSession, root: str, as_of=marts.DEFAULT_AS_OF,
    raw: str = RAW_NAMESPACE, staging: str = STAGING_NAMESPACE, mart: str = MART_NAMESPACE,
) -> DataFrame:
    """Load the raw tables, register the staged views and build the marts; one row per relation.

    Views follow the raw tables; marts keep the state of this build. A rerun
    replaces everything. Metric jobs read the result through
    ``PublishedMarts``.
    """
    load_raw(spark, root, namespace=raw)
    create_staged_views(spark, staging, raw)
    source = Marketplace(spark, root, as_of)
    stored = build_marts(source, source.raw.seller_location_history, mart, now_utc())
    relations = [(raw, name, "table") for name in RAW_TABLES]
    relations += [(staging, name, "view") for name in STAGED_VIEWS_SQL]
    relations += [(mart, name, "table") for name in stored]
    counted = [
        spark.table(f"`{namespace}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(namespace.lower()).alias("namespace"), F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "row_count")
        for namespace, name, kind in relations]
    return reduce(DataFrame.unionByName, counted)
