"""Data-quality jobs: assertion report, integrity and duplicate checks, failing rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.context import Marketplace
from marketlens.operators.checks import check_accepted_values, check_not_null, check_unique
from marketlens.plans import quality
from marketlens.sources import RAW_TABLES, read_raw


def relations(mp: Marketplace) -> dict[str, DataFrame]:
    """The staged relations, marts and seed that the refresh assertions check."""
    return {
        "stg_orders": mp.orders,
        "stg_order_items": mp.items,
        "stg_order_payments": mp.payments,
        "stg_order_reviews": mp.reviews,
        "stg_customers": mp.customers,
        "stg_sellers": mp.sellers,
        "stg_products": mp.products,
        "stg_geolocation": mp.geolocation,
        "fct_orders": mp.facts,
        "fct_delivery_performance": mp.lanes,
        "fct_seller_performance": mp.seller_scores,
        "fct_rfm_segments": mp.rfm,
        "dim_sellers_scd": mp.seller_dim,
        "fct_customer_ltv": mp.ltv,
        "seller_location_history": mp.raw.seller_location_history,
    }


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 55 refresh assertions over staging, marts and seed, one row each."""
    return quality.quality_report(relations(Marketplace(spark, root, reuse_facts=True)))


def orders_missing_customer(spark: SparkSession, root: str) -> DataFrame:
    """Order fact rows without a customer person id."""
    facts = Marketplace(spark, root).facts
    return check_not_null(facts, "customer_unique_id").select(
        "order_id", "order_status", "order_date"
    )


def repeated_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Staged order ids occurring more than once, with their counts."""
    return check_unique(Marketplace(spark, root).orders, "order_id")


def invalid_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Staged review scores outside 1..5, with counts."""
    return check_accepted_values(Marketplace(spark, root).reviews, "review_score", range(1, 6))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned and NULL references across the raw tables."""
    parts = [
        quality.orphan_counts(
            read_raw(spark, root, child), ref, read_raw(spark, root, parent), key,
            f"{child}.{ref} -> {parent}.{key}",
        )
        for child, ref, parent, key in quality.REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows and exact repeats."""
    parts = [quality.duplicate_counts(read_raw(spark, root, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "duplicate_raw_rows", "invalid_review_scores", "orders_missing_customer",
    "quality_report", "referential_integrity_report", "relations", "repeated_order_ids",
]
