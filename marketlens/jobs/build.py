"""Mart jobs: build one mart, replace its stored table in full, return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.context import Marketplace, now_utc
from marketlens.plans import marts
from marketlens.sources import temporary_tables, write_table

MART_NAMESPACE = "marts"


def publish_mart(
    df: DataFrame, name: str, namespace: str = MART_NAMESPACE, loaded_at=None, root: str | None = None
) -> DataFrame:
    """Stamp ``_loaded_at`` (now, unless given), replace the stored mart, return it read back."""
    return write_table(marts.stamp_loaded_at(df, loaded_at or now_utc()), namespace, name, root)


@temporary_tables()
def build_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Order fact table: one row per staged order, stamped with the build time."""
    return publish_mart(Marketplace(spark, root).facts, "fct_orders")


@temporary_tables()
def build_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery scorecard per seller, both states and purchase month."""
    return publish_mart(Marketplace(spark, root).lanes, "fct_delivery_performance")


@temporary_tables()
def build_seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime scorecard per seller."""
    return publish_mart(Marketplace(spark, root).seller_scores, "fct_seller_performance")


@temporary_tables()
def build_rfm_segments(spark: SparkSession, root: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    """RFM quintile scores and segment per customer."""
    return publish_mart(Marketplace(spark, root, as_of).rfm, "fct_rfm_segments")


@temporary_tables()
def build_customer_ltv(spark: SparkSession, root: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    """Customer lifetime value and tier."""
    return publish_mart(Marketplace(spark, root, as_of).ltv, "fct_customer_ltv")


@temporary_tables()
def build_seller_scd(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 seller location dimension."""
    return publish_mart(Marketplace(spark, root).seller_dim, "dim_sellers_scd")
