"""The refresh's column assertions and the relations they check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.checks import (
    Assertion,
    accepted_values,
    not_null,
    run_assertions,
    unique,
)

# The 55 assertions run after every refresh: (relation, column, check).
REFRESH_ASSERTIONS: list[Assertion] = [
    *not_null("stg_orders", "order_id", "customer_id", "order_status", "order_date"),
    unique("stg_orders", "order_id"),
    *not_null("stg_order_items", "order_id", "order_item_id", "product_id", "seller_id", "price"),
    *not_null("stg_order_payments", "order_id", "total_payment_value"),
    unique("stg_order_payments", "order_id"),
    *not_null("stg_order_reviews", "review_id", "order_id", "review_score"),
    unique("stg_order_reviews", "order_id"),
    accepted_values("stg_order_reviews", "review_score", [1, 2, 3, 4, 5]),
    *not_null("stg_customers", "customer_id", "customer_unique_id"),
    unique("stg_customers", "customer_id"),
    *not_null("stg_sellers", "seller_id"),
    unique("stg_sellers", "seller_id"),
    *not_null("stg_products", "product_id", "category"),
    unique("stg_products", "product_id"),
    *not_null("stg_geolocation", "zip_code"),
    *not_null("fct_orders", "order_id", "customer_unique_id", "order_date", "order_status"),
    unique("fct_orders", "order_id"),
    *not_null("fct_delivery_performance", "seller_id", "year_month", "orders_delivered"),
    *not_null("fct_seller_performance", "seller_id", "total_revenue"),
    unique("fct_seller_performance", "seller_id"),
    *not_null("fct_rfm_segments", "customer_unique_id", "segment", "rfm_score"),
    unique("fct_rfm_segments", "customer_unique_id"),
    *not_null("dim_sellers_scd", "seller_version_key", "seller_id", "valid_from", "is_current"),
    unique("dim_sellers_scd", "seller_version_key"),
    *not_null("fct_customer_ltv", "customer_unique_id", "total_revenue", "customer_tier"),
    unique("fct_customer_ltv", "customer_unique_id"),
    *not_null("seller_location_history", "seller_id", "seller_city", "seller_state",
              "effective_date"),
]


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per refresh assertion with its failure count and pass flag."""
    return run_assertions(relations, REFRESH_ASSERTIONS)


# ------------------------------------------------------ referential integrity

# (child table, child column, parent table, parent column)
REFERENCES: list[tuple[str, str, str, str]] = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("customers", "customer_id", "shop_orders", "customer_id"),
]


def orphan_counts(child: DataFrame, ref: str, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, and rows with a NULL one.

    Child references are counted per value before the join, so a value
    shared by a large share of the rows is one row in the join.
    """
    refs = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    joined = refs.join(keys, F.col("_ref") == F.col("_key"), "left")
    return joined.agg(
        F.coalesce(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_key").isNull(), F.col("_n"))),
            F.lit(0),
        ).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).alias(
            "null_refs"
        ),
    ).select(F.lit(name).alias("relation"), "orphan_rows", "null_refs")


def duplicate_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and repeats of one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
    )
