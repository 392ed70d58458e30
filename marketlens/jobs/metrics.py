"""BI metric jobs over the order, RFM and lane marts.

``root`` is the folder of raw tables, from which the marts are then built, or
``PublishedMarts``, which are read as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import (
    money,
    month_start,
    quarter_start,
    rounded_ratio,
    to_double,
    year_start,
)
from marketlens.jobs.context import PublishedMarts, open_marts
from marketlens.plans import metrics as m


def order_metrics(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """The ten order measures by customer state and order status."""
    return m.measure(open_marts(spark, root).facts, ["customer_state", "order_status"],
                     m.order_measures())


def customer_metrics(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """The six customer measures by RFM segment."""
    return m.measure(open_marts(spark, root).rfm, ["segment"], m.customer_measures())


def lane_metrics(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """The seven lane measures by delivery lane (seller state → customer state)."""
    lanes = open_marts(spark, root).lanes.withColumn("delivery_lane", m.delivery_lane())
    return m.measure(lanes, ["delivery_lane"], m.lane_measures())


def joined_metrics(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Order, customer and lane measures by customer state, each row counted once."""
    mp = open_marts(spark, root, reuse_facts=True)
    out = m.explore(
        mp.facts, mp.rfm, mp.lanes,
        ["orders.customer_state"],
        ["orders.count_orders", "orders.total_gross_revenue", "rfm.total_lifetime_revenue",
         "lanes.total_orders_delivered"],
    )
    return out.select(
        F.col("orders__customer_state").alias("customer_state"),
        F.col("orders__count_orders").alias("count_orders"),
        F.col("orders__total_gross_revenue").alias("total_gross_revenue"),
        F.col("rfm__total_lifetime_revenue").alias("total_lifetime_revenue"),
        F.col("lanes__total_orders_delivered").alias("total_orders_delivered"),
    )


def ad_hoc_metric_query(
    spark: SparkSession,
    root: str | PublishedMarts,
    dimensions: Sequence[str] = ("orders.customer_state", "rfm.segment_health"),
    measures: Sequence[str] = (
        "orders.count_orders", "orders.avg_order_value", "orders.late_rate", "rfm.count_customers",
        "rfm.avg_rfm_score", "lanes.avg_late_rate", "lanes.count_lanes"),
    where: Sequence[tuple] = (("orders.is_delivered", "=", True),),
) -> DataFrame:
    """Any measures by any fields of the three marts; by default delivered orders by state and health group.

    See ``marketlens.plans.metrics.explore`` for field names and conditions.
    """
    mp = open_marts(spark, root, reuse_facts=True)
    return m.explore(mp.facts, mp.rfm, mp.lanes, dimensions, measures, where)


def revenue_by_segment(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Revenue, orders and customers by RFM segment; unscored customers' orders under NULL."""
    mp = open_marts(spark, root, reuse_facts=True)
    scored = mp.rfm.select(F.col("customer_unique_id").alias("_cuid"), "segment")
    joined = mp.facts.join(scored, F.col("customer_unique_id") == F.col("_cuid"), "left")
    return joined.groupBy("segment").agg(
        to_double(F.sum(money("gross_revenue"))).alias("total_gross_revenue"),
        F.count(F.lit(1)).alias("count_orders"),
        F.count_distinct("_cuid").alias("count_customers"),
    )


def late_rate_by_month(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Orders, late orders and late rate by purchase month, all statuses."""
    facts = open_marts(spark, root).facts
    return facts.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("count_orders"),
        F.count_if(F.col("is_late")).alias("count_late_orders"),
        (F.count_if(F.col("is_late")) / F.count(F.lit(1))).alias("late_rate"),
    )


def delivery_by_seller_state(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Unweighted lane means by seller state over the lanes that orders reach."""
    mp = open_marts(spark, root, reuse_facts=True)
    out = m.explore(
        mp.facts, mp.rfm, mp.lanes,
        ["lanes.seller_state"],
        ["lanes.avg_delivery_days", "lanes.avg_late_rate", "lanes.avg_review_score"],
    )
    return out.select(
        F.col("lanes__seller_state").alias("seller_state"),
        F.col("lanes__avg_delivery_days").alias("avg_delivery_days"),
        F.col("lanes__avg_late_rate").alias("avg_late_rate"),
        F.col("lanes__avg_review_score").alias("avg_review_score"),
    )


AT_RISK_SEGMENTS = ("At Risk", "Cant Lose Them")


def at_risk_customers(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """At-risk customers with their RFM score, lifetime revenue and recency."""
    rfm = open_marts(spark, root).rfm
    return (
        rfm.filter(F.col("segment").isin(*AT_RISK_SEGMENTS))
        .groupBy("customer_unique_id", "rfm_score")
        .agg(
            to_double(F.sum(money("monetary"))).alias("total_lifetime_revenue"),
            F.avg("recency_days").alias("avg_recency_days"),
        )
    )


def drill_down_orders(spark: SparkSession, root: str | PublishedMarts, month: str = "2018-03") -> DataFrame:
    """Late orders purchased in one month (the rows behind its late-order count)."""
    start = _dt.date.fromisoformat(f"{month}-01")
    facts = open_marts(spark, root).facts
    return facts.filter(F.col("is_late") & (month_start("order_date") == F.lit(start))).select(
        "order_id", "customer_unique_id", "order_date", "order_status", "gross_revenue"
    )


def drill_down_customers(spark: SparkSession, root: str | PublishedMarts, segment: str = "Champions") -> DataFrame:
    """The RFM rows behind one segment's customer count."""
    rfm = open_marts(spark, root).rfm
    return rfm.filter(F.col("segment") == F.lit(segment)).select(
        "customer_unique_id", "segment", "rfm_score", "recency_days", "frequency", "monetary"
    )


def drill_down_lanes(spark: SparkSession, root: str | PublishedMarts, seller_state: str = "KA") -> DataFrame:
    """The lane rows behind one seller state's lane count."""
    lanes = open_marts(spark, root).lanes
    return lanes.filter(F.col("seller_state") == F.lit(seller_state)).select(
        "seller_id", "seller_state", "customer_state", "year_month", "orders_delivered",
        "avg_delivery_days", "late_rate_pct",
    )


def order_time_grains(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Orders and gross revenue per date, month, quarter and year of purchase.

    Each order row is expanded to its four periods and all grains are
    counted in one aggregation.
    """
    facts = open_marts(spark, root).facts.filter(F.col("order_date").isNotNull())
    periods = F.array(
        F.struct(F.lit("date").alias("grain"), F.col("order_date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start("order_date").alias("period_start")),
        F.struct(F.lit("quarter").alias("grain"),
                 quarter_start("order_date").alias("period_start")),
        F.struct(F.lit("year").alias("grain"), year_start("order_date").alias("period_start")),
    )
    return (
        facts.select(F.explode(periods).alias("_p"), "gross_revenue")
        .groupBy(F.col("_p.grain").alias("grain"), F.col("_p.period_start").alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("count_orders"),
            to_double(F.sum(money("gross_revenue"))).alias("total_gross_revenue"),
        )
    )


def formatted_order_metrics(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Order measures by status as display text (fixed decimals, percentage form).

    The displayed values are rounded half away from zero from their exact
    components: the decimal revenue sum, and integer sums over counts.
    """
    facts = open_marts(spark, root).facts
    delivered_days = F.when(F.col("is_delivered"), F.col("delivery_days"))
    agg = facts.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("count_orders"),
        F.sum(money("gross_revenue")).alias("_rev"),
        F.sum(delivered_days).alias("_dd_sum"),
        F.count(delivered_days).alias("_dd_n"),
        F.count_if(F.col("is_late")).alias("_late"),
    )
    rev = F.round(F.col("_rev"), 2)
    days = rounded_ratio("_dd_sum", "_dd_n", 1)
    rate = rounded_ratio(F.col("_late") * 100, "count_orders", 1)
    return agg.select(
        "order_status",
        "count_orders",
        m.format_fixed(rev, 2).alias("total_gross_revenue_text"),
        m.format_fixed(days, 1).alias("avg_delivery_days_text"),
        m.format_fixed(rate, 1, "%").alias("late_rate_text"),
    )


def segment_health_summary(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Customers and lifetime revenue by segment health group."""
    rfm = open_marts(spark, root).rfm
    return rfm.groupBy(m.segment_health("segment").alias("segment_health")).agg(
        F.count_distinct("customer_unique_id").alias("count_customers"),
        to_double(F.sum(money("monetary"))).alias("total_lifetime_revenue"),
    )


def segments_by_score(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """RFM segments ranked by mean RFM score (lowest first), then by label."""
    rfm = open_marts(spark, root).rfm
    per = rfm.groupBy("segment").agg(
        F.avg("rfm_score").alias("avg_rfm_score"), F.count(F.lit(1)).alias("count_customers")
    )
    # one row per segment label: a handful of rows, so a global order is cheap
    w = Window.orderBy(F.col("avg_rfm_score").asc_nulls_last(), F.col("segment").asc_nulls_last())
    return per.withColumn("sort_rank", F.row_number().over(w).cast("int"))


def order_flags_yes_no(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Orders and revenue by delivered and late flags shown as Yes/No."""
    facts = open_marts(spark, root).facts
    return facts.groupBy(
        m.yes_no("is_delivered").alias("is_delivered"), m.yes_no("is_late").alias("is_late")
    ).agg(
        F.count(F.lit(1)).alias("count_orders"),
        to_double(F.sum(money("gross_revenue"))).alias("total_gross_revenue"),
    )


def estimated_month_metrics(spark: SparkSession, root: str | PublishedMarts) -> DataFrame:
    """Orders, late orders and mean delay by promised delivery month."""
    facts = open_marts(spark, root).facts
    return facts.groupBy(month_start("estimated_delivery_at").alias("estimated_month")).agg(
        F.count(F.lit(1)).alias("count_orders"),
        F.count_if(F.col("is_late")).alias("count_late_orders"),
        F.avg("delay_days").alias("avg_delay_days"),
    )
