"""Analysis jobs over the raw tables in ``root``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.context import Marketplace
from marketlens.plans import analytics as a
from marketlens.plans import cities, insights, statements
from marketlens.sources import ensure_checkpoint_dir


def seller_version_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the seller location version valid on its purchase date."""
    mp = Marketplace(spark, root)
    return a.seller_version_at(mp.items, mp.orders, mp.seller_dim)


def seller_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: location versions, state and city changes, current state."""
    return a.seller_relocations(Marketplace(spark, root).seller_dim)


def seller_state_moves_impact(spark: SparkSession, root: str) -> DataFrame:
    """Whether moving to another state changed how fast and how punctually a seller's orders arrive."""
    mp = Marketplace(spark, root)
    return a.seller_state_moves(mp.seller_dim, mp.orders, mp.items)


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention by first-purchase cohort month and months since."""
    return a.cohort_retention(Marketplace(spark, root).facts)


def rfm_segment_migration(
    spark: SparkSession, root: str, from_date: str = "2018-04-17", to_date: str = "2018-10-17"
) -> DataFrame:
    """Customer moves between RFM segments from one scoring date to a later one."""
    ensure_checkpoint_dir(spark)
    return a.segment_migration(
        Marketplace(spark, root).facts,
        _dt.date.fromisoformat(from_date),
        _dt.date.fromisoformat(to_date),
    )


def rfm_monthly_snapshots(
    spark: SparkSession, root: str, first: str = "2017-01-31", last: str = "2018-09-30"
) -> DataFrame:
    """RFM segment sizes, mean spend and recency at every month end (a backfill)."""
    ensure_checkpoint_dir(spark)
    dates = a.month_ends(_dt.date.fromisoformat(first), _dt.date.fromisoformat(last))
    return a.rfm_snapshots(Marketplace(spark, root).facts, dates)


def customer_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, revenue and revenue share per lifetime value tier."""
    return a.tier_summary(Marketplace(spark, root).ltv)


def top_sellers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue sellers in each seller state."""
    return a.top_sellers_by_state(Marketplace(spark, root).seller_scores, 10)


def geolocation_zip_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Zip prefixes whose geolocation points name more than one state."""
    return a.zip_conflicts(Marketplace(spark, root).raw.geolocation)


def delivered_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders without any staged order line."""
    facts = Marketplace(spark, root).facts
    return facts.filter(F.col("is_delivered") & F.col("item_count").isNull()).select(
        "order_id", "customer_unique_id", "order_date", "total_payment_value"
    )


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales, delivery and review outcomes per English product category."""
    mp = Marketplace(spark, root)
    return a.category_performance(mp.items, mp.products, mp.facts)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue and freight per English category and purchase month."""
    mp = Marketplace(spark, root)
    return a.category_monthly_revenue(mp.items, mp.orders, mp.products)


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, orders, revenue and freight per seller."""
    mp = Marketplace(spark, root)
    return a.seller_monthly_revenue(mp.items, mp.orders)


def customer_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders, delivered revenue and late rate per customer state."""
    return a.state_summary(Marketplace(spark, root).facts)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders, paid value and installments by primary payment type."""
    return a.payment_mix(Marketplace(spark, root).facts)


def payment_installments_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows and value by payment type and installments."""
    return a.installments_distribution(Marketplace(spark, root).raw.order_payments)


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose paid total and item revenue disagree by more than a cent."""
    return a.payment_reconciliation(Marketplace(spark, root).facts)


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: mean approval hours, handling days and transit days."""
    return a.lifecycle_durations(Marketplace(spark, root).orders)


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Per review month: reviews kept, answered, mean hours to answer, low scores."""
    return a.review_response_times(Marketplace(spark, root).reviews)


def lane_distance_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivery days and late rate of delivered order lines by seller-to-customer distance."""
    mp = Marketplace(spark, root)
    return a.delivery_by_distance(mp.orders, mp.customers, mp.items, mp.sellers,
                                  mp.raw.geolocation)


def lane_history_by_state_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Delivery scorecard keyed by the seller state valid when each order was placed."""
    mp = Marketplace(spark, root)
    return a.delivery_by_state_at_purchase(mp.orders, mp.customers, mp.items, mp.seller_dim)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which product categories the same customers buy."""
    mp = Marketplace(spark, root)
    return insights.category_affinity(mp.orders, mp.customers, mp.items, mp.products)


def review_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words that mark negative reviews."""
    return insights.complaint_terms(Marketplace(spark, root).reviews)


def seller_dispatch_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """How often each seller ships too late, and which late deliveries followed from that."""
    mp = Marketplace(spark, root)
    return a.dispatch_punctuality(mp.items, mp.orders)


def ltv_projection_backtest(spark: SparkSession, root: str, as_of: str = "2017-10-17") -> DataFrame:
    """How well the projected annual value of a past date foretold the year after it."""
    return a.ltv_backtest(Marketplace(spark, root).facts, _dt.date.fromisoformat(as_of))


def seller_payment_split(spark: SparkSession, root: str) -> DataFrame:
    """What was paid for each order, split over its sellers to the cent."""
    mp = Marketplace(spark, root)
    return statements.split_payments(mp.items, mp.payments)


def canonical_city_names(spark: SparkSession, root: str) -> DataFrame:
    """One proper spelling for every city name in the raw tables."""
    raw = Marketplace(spark, root).raw
    return cities.canonical_cities([
        raw.customers.select("customer_city", "customer_state"),
        raw.sellers.select("seller_city", "seller_state"),
        raw.geolocation.select("geolocation_city", "geolocation_state"),
        raw.seller_location_history.select("seller_city", "seller_state"),
    ])
