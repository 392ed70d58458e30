"""Marts: order facts, delivery lanes, seller scorecards, RFM, lifetime value, seller history.

Each builder is a pure function of staged relations (or of the order facts)
and returns a lazy DataFrame; ``marketlens.jobs`` stores them. Money is
summed exactly and every rounded mean or rate is rounded half away from zero
on its exact value (see ``marketlens.functions.numeric``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    MONEY,
    as_date,
    concat_key,
    money,
    month_start,
    round_half_away,
    rounded_money_mean,
    rounded_ratio,
    title_case,
    to_double,
)
from marketlens.operators.ntile import exact_ntiles
from marketlens.operators.versions import add_versions

DEFAULT_AS_OF = _dt.date(2018, 10, 17)


def stamp_loaded_at(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Append ``_loaded_at``: one build time for every row (now, unless given)."""
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc)
    return df.withColumn("_loaded_at", F.lit(at).cast("timestamp"))


# ---------------------------------------------------------------- order facts


def item_totals(items: DataFrame) -> DataFrame:
    """Staged order lines rolled up per order (exact money sums)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        to_double(F.sum(money("price"))).alias("items_revenue"),
        to_double(F.sum(money("freight_value"))).alias("total_freight"),
        to_double(F.sum(money("price") + money("freight_value"))).alias("gross_revenue"),
    )


ORDER_FACT_COLUMNS = [
    "order_id", "customer_unique_id", "customer_city", "customer_state", "order_status",
    "order_date", "purchased_at", "delivered_at", "estimated_delivery_at", "item_count",
    "items_revenue", "total_freight", "gross_revenue", "total_payment_value",
    "primary_payment_type", "max_installments", "delivery_days", "delay_days", "is_delivered",
    "is_canceled", "is_late", "review_score", "review_is_positive", "review_is_negative",
]


def order_facts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per staged order with customer, money, delivery and review facts.

    Items are aggregated before the join so the order grain survives. A
    missing match leaves NULL, never 0. ``_loaded_at`` is added by the caller.
    """
    cust = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    pays = payments.select(
        "order_id", "total_payment_value", "primary_payment_type", "max_installments"
    )
    revs = reviews.select(
        "order_id",
        "review_score",
        F.col("is_positive").alias("review_is_positive"),
        F.col("is_negative").alias("review_is_negative"),
    )
    # customers first: the order stream is then shuffled by customer_id once and
    # by order_id once, and every order_id join (here and in the marts built on
    # the facts) shares that partitioning
    joined = (
        orders.join(cust, "customer_id", "left")
        .join(item_totals(items), "order_id", "left")
        .join(pays, "order_id", "left")
        .join(revs, "order_id", "left")
    )
    return joined.withColumn("is_late", F.col("delay_days") > 0).select(*ORDER_FACT_COLUMNS)


# ------------------------------------------------------- delivery performance

LANE_KEYS = ["seller_id", "seller_state", "customer_state", "year_month"]


def lane_partials(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows of delivered orders summed per (seller, customer state, month).

    Orders without items keep one row with a NULL seller. Summing before the
    seller lookup keeps a seller holding a large share of all lines from
    skewing the join: only its few groups reach it.
    """
    delivered = facts.filter(F.col("is_delivered")).select(
        "order_id", "customer_state", "order_date", "delivery_days", "delay_days", "is_late",
        "review_score",
    )
    rows = delivered.join(items.select("order_id", "seller_id"), "order_id", "left")
    return rows.groupBy(
        "seller_id", "customer_state", month_start("order_date").alias("year_month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("delivery_days").alias("delivery_sum"),
        F.count("delivery_days").alias("delivery_n"),
        F.sum("delay_days").alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
        F.count_if(F.col("is_late")).alias("late"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
    )


_PARTIAL_SUMS = ["rows", "delivery_sum", "delivery_n", "delay_sum", "delay_n", "late", "score_sum",
                 "score_n"]


def finish_lanes(partials: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach seller states to lane partial sums and compute the rounded measures."""
    seller_states = sellers.select("seller_id", "seller_state")
    grouped = (
        partials.join(seller_states, "seller_id", "left")
        .groupBy(*LANE_KEYS)
        .agg(*[F.sum(c).alias(c) for c in _PARTIAL_SUMS])
    )
    return grouped.select(
        *LANE_KEYS,
        F.col("rows").alias("orders_delivered"),
        rounded_ratio("delivery_sum", "delivery_n", 1).alias("avg_delivery_days"),
        rounded_ratio("delay_sum", "delay_n", 1).alias("avg_delay_days"),
        F.col("late").cast("long").alias("late_orders"),
        rounded_ratio(F.col("late") * 100, "rows", 1).alias("late_rate_pct"),
        rounded_ratio("score_sum", "score_n", 2).alias("avg_review_score"),
        F.col("score_n").alias("reviewed_orders"),
    )


def delivery_performance(facts: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivery scorecard per seller, seller state, customer state and purchase month.

    Counts are over item rows of delivered orders, so ``orders_delivered``
    counts lines and means are item-weighted.
    """
    return finish_lanes(lane_partials(facts, items), sellers)


# --------------------------------------------------------- seller performance


def seller_sums(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines summed per seller.

    They are summed per seller and order first, where the join has left them: this
    counts the orders and spreads a dominant seller over many tasks.
    """
    f = facts.select(
        "order_id", "is_delivered", "is_canceled", "is_late", "delivery_days", "review_score",
        "review_is_positive", "review_is_negative",
    )
    rows = items.select("order_id", "seller_id", "price", "freight_value").join(f, "order_id", "left")
    per_order = rows.groupBy("seller_id", "order_id").agg(
        F.sum(money("price")).alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum(money("freight_value")).alias("freight_sum"),
        F.count_if(F.col("is_delivered")).alias("delivered"),
        F.count_if(F.col("is_canceled")).alias("canceled"),
        F.count_if(F.col("is_late")).alias("late"),
        F.sum(F.when(F.col("is_delivered"), F.col("delivery_days"))).alias("dd_sum"),
        F.count(F.when(F.col("is_delivered"), F.col("delivery_days"))).alias("dd_n"),
        F.count("review_score").alias("reviewed"),
        F.sum("review_score").alias("score_sum"),
        F.count_if(F.col("review_is_positive")).alias("positive"),
        F.count_if(F.col("review_is_negative")).alias("negative"),
    )
    exact = {"price_sum", "freight_sum"}
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.sum(c).cast(MONEY if c in exact else "long").alias(c) for c in per_order.columns[2:]],
    )


def seller_products(items: DataFrame) -> DataFrame:
    """Number of different products per seller."""
    pairs = items.select("seller_id", "product_id").distinct()
    return pairs.groupBy("seller_id").agg(F.count("product_id").alias("distinct_products"))


def finish_sellers(sums: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach the seller rows to ``seller_sums`` with ``seller_products`` and compute the rounded measures.

    If a seller id had several identical seller rows, additive measures scale
    by that multiplicity, exactly as a row-level join would.
    """
    seller_rows = sellers.groupBy("seller_id", "seller_city", "seller_state").agg(
        F.count(F.lit(1)).alias("_m")
    )
    j = sums.join(seller_rows, "seller_id", "left").withColumn(
        "_m", F.coalesce(F.col("_m"), F.lit(1))
    )
    m = F.col("_m")
    return j.select(
        "seller_id",
        "seller_city",
        "seller_state",
        "total_orders",
        "distinct_products",
        round_half_away(F.col("price_sum") * m, 2).alias("total_revenue"),
        round_half_away(F.col("freight_sum") * m, 2).alias("total_freight_charged"),
        rounded_money_mean("price_sum", "price_n", 2).alias("avg_item_price"),
        (F.col("delivered") * m).alias("delivered_orders"),
        (F.col("canceled") * m).alias("canceled_orders"),
        (F.col("late") * m).alias("late_orders"),
        rounded_ratio(F.col("late") * 100, "delivered", 1).alias("late_rate_pct"),
        rounded_ratio("dd_sum", "dd_n", 1).alias("avg_delivery_days"),
        (F.col("reviewed") * m).alias("reviewed_orders"),
        rounded_ratio("score_sum", "reviewed", 2).alias("avg_review_score"),
        (F.col("positive") * m).alias("positive_reviews"),
        (F.col("negative") * m).alias("negative_reviews"),
    )


def seller_performance(facts: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lifetime scorecard per seller over all its order lines, any order status."""
    return finish_sellers(seller_sums(facts, items).join(seller_products(items), "seller_id", "left"), sellers)


# ----------------------------------------------------------------------- RFM

DEFAULT_SEGMENT = "Potential Loyalists"


def segment_of(r: Column, f: Column) -> Column:
    """Rule-based RFM segment from recency and frequency scores (first match wins)."""
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when(r >= 4, "Recent Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when(r <= 2, "Lost")
        .otherwise(DEFAULT_SEGMENT)
    )


def purchase_totals(facts: DataFrame, *keys: str) -> DataFrame:
    """Last date, number and exact revenue of each customer's delivered, priced orders, per further ``keys``."""
    src = facts.filter(F.col("is_delivered") & F.col("gross_revenue").isNotNull())
    return src.groupBy("customer_unique_id", *keys).agg(
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(money("gross_revenue")).alias("revenue"),
    )


def rfm_measures(totals: DataFrame, as_of: Column) -> DataFrame:
    """Recency, frequency and monetary on the scoring date ``as_of`` from ``purchase_totals``."""
    return totals.select(
        "customer_unique_id",
        F.datediff(as_of, F.col("last_date")).alias("recency_days"),
        "frequency",
        round_half_away("revenue", 2).alias("monetary"),
        as_of.alias("as_of_date"),
    )


def rfm_base(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary per customer from delivered, priced orders."""
    return rfm_measures(purchase_totals(facts), F.lit(as_date(as_of)))


def score_rfm(base: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Whole-table quintiles of recency, frequency and monetary, then the segment."""
    group_cols = group_cols or []
    scored = exact_ntiles(
        base,
        [
            ("_rb", ["recency_days", "customer_unique_id"]),
            ("f_score", ["frequency", "customer_unique_id"]),
            ("m_score", ["monetary", "customer_unique_id"]),
        ],
        5,
        group_cols=group_cols,
    )
    r = (F.lit(6) - F.col("_rb")).cast("int")
    return scored.select(
        *group_cols,
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        "f_score",
        "m_score",
        rounded_ratio(r + F.col("f_score") + F.col("m_score"), F.lit(3), 2).alias("rfm_score"),
        segment_of(r, F.col("f_score")).alias("segment"),
        "as_of_date",
    )


def rfm_segments(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM scores and segment per customer as of a scoring date."""
    return score_rfm(rfm_base(facts, as_of))


# --------------------------------------------------------------------- LTV

def tier_of(orders: Column) -> Column:
    """Lifetime value tier from a customer's delivered order count."""
    return (
        F.when(orders == 1, "One-Time")
        .when(orders <= 3, "Occasional")
        .when(orders <= 7, "Regular")
        .otherwise("VIP")
    )


def customer_days(facts: DataFrame) -> DataFrame:
    """Delivered orders summed per customer and purchase date."""
    return facts.filter(F.col("is_delivered")).groupBy("customer_unique_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("gross_revenue").alias("priced"),
        F.sum(money("gross_revenue")).alias("revenue"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
    )


def customer_ltv(facts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order history, spend, gaps, annualized value and tier per customer."""
    src = facts.filter(F.col("is_delivered"))
    agg = src.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(money("gross_revenue")).alias("_rev"),
        F.count("gross_revenue").alias("_rev_n"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("reviewed_orders"),
    )
    return _finish_ltv(agg, as_of)


def ltv_from_days(days: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rows of ``customer_ltv`` from ``customer_days``."""
    agg = days.groupBy("customer_unique_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum(F.when(F.col("priced") > 0, F.col("revenue"))).cast(MONEY).alias("_rev"),
        F.sum("priced").alias("_rev_n"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("scored").alias("reviewed_orders"),
    )
    return _finish_ltv(agg, as_of)


def totals_from_days(days: DataFrame) -> DataFrame:
    """The rows of ``purchase_totals`` from ``customer_days``."""
    return days.where("priced > 0").groupBy("customer_unique_id").agg(
        F.max("order_date").alias("last_date"), F.sum("priced").alias("frequency"), F.sum("revenue").cast(MONEY).alias("revenue"))


def _finish_ltv(agg: DataFrame, as_of) -> DataFrame:
    as_of_col = F.lit(as_date(as_of))
    age = F.datediff(as_of_col, F.col("first_order_date"))
    span = F.datediff(F.col("last_order_date"), F.col("first_order_date"))
    total_cents = F.round(F.col("_rev"), 2) * F.lit(100)
    return agg.select(
        "customer_unique_id",
        "total_orders",
        round_half_away("_rev", 2).alias("total_revenue"),
        rounded_money_mean("_rev", "_rev_n", 2).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        age.alias("customer_age_days"),
        F.datediff(as_of_col, F.col("last_order_date")).alias("recency_days"),
        rounded_ratio(span, F.col("total_orders") - 1, 1).alias("avg_days_between_orders"),
        rounded_ratio("_score_sum", "reviewed_orders", 2).alias("avg_review_score"),
        "reviewed_orders",
        F.when(age > 0, rounded_ratio(total_cents * F.lit(365), age * F.lit(100), 2)).alias(
            "projected_annual_ltv"
        ),
        tier_of(F.col("total_orders")).alias("customer_tier"),
        as_of_col.alias("as_of_date"),
    )


# ------------------------------------------------------------- seller history


def clean_seller_history(history: DataFrame) -> DataFrame:
    return history.select(
        "seller_id",
        title_case("seller_city").alias("seller_city"),
        F.upper("seller_state").alias("seller_state"),
        F.col("effective_date").alias("valid_from"),
    )


SCD_COLUMNS = [
    "seller_version_key", "seller_id", "seller_city", "seller_state", "valid_from", "valid_to",
    "is_current", "version_number",
]


def seller_scd(history: DataFrame) -> DataFrame:
    """Type-2 seller location dimension, one version per change-log row."""
    versions = add_versions(
        clean_seller_history(history),
        key="seller_id",
        order_cols=["valid_from", "seller_city", "seller_state"],
        valid_from="valid_from",
    )
    return versions.withColumn(
        "seller_version_key",
        concat_key(F.col("seller_id"), F.lit("_v"), F.col("version_number")),
    ).select(*SCD_COLUMNS)


__all__ = [
    "DEFAULT_AS_OF", "ORDER_FACT_COLUMNS", "SCD_COLUMNS", "customer_ltv", "delivery_performance",
    "item_totals", "order_facts", "rfm_base", "rfm_segments", "score_rfm", "segment_of",
    "seller_performance", "seller_scd", "stamp_loaded_at", "tier_of",
]
