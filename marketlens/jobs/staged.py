"""Staging jobs: each returns one staged relation over the raw tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.context import Marketplace


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders with status flags, delivery and delay days and the order date."""
    return Marketplace(spark, root).orders


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with all three ids and the line total of price plus freight."""
    return Marketplace(spark, root).items


def stage_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per order: total paid, most installments, primary payment type, row count."""
    return Marketplace(spark, root).payments


def stage_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each order's latest review with trimmed comments and score flags."""
    return Marketplace(spark, root).reviews


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer aliases with title-cased city and upper-cased state."""
    return Marketplace(spark, root).customers


def stage_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with title-cased city and upper-cased state."""
    return Marketplace(spark, root).sellers


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with an English category and typed measurements."""
    return Marketplace(spark, root).products


def stage_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinates and a city per zip prefix and raw state."""
    return Marketplace(spark, root).geolocation
