"""Approximate queries for dashboards over very large order and customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.context import Marketplace
from marketlens.plans import marts
from marketlens.sources import materialize

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct customers per state."""
    facts = Marketplace(spark, root).facts
    agg = facts.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("_est"),
    )
    return agg.select(
        "customer_state", "orders", F.least(F.col("_est"), F.col("orders")).alias("approx_customers")
    )


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of delivery days per customer state from a sketch."""
    facts = Marketplace(spark, root).facts.filter(
        F.col("is_delivered") & F.col("delivery_days").isNotNull()
    )
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return facts.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "customer_state",
        "n",
        F.col("_q")[0].cast("int").alias("p50_delivery_days"),
        F.col("_q")[1].cast("int").alias("p90_delivery_days"),
    )


def approx_rfm_scores(spark: SparkSession, root: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    """RFM scores from approximate quintile cut-offs instead of exact ranks.

    One aggregate sketches the 20/40/60/80% cut-offs of recency, frequency
    and monetary; the twelve cut-offs come back to the driver and every
    customer is scored against them with plain comparisons, so equal values
    share a score and no ranking shuffle is needed.
    """
    base = materialize(marts.rfm_base(Marketplace(spark, root, as_of).facts, as_of))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = base.agg(
        *[
            F.percentile_approx(c, probs, QUANTILE_ACCURACY).alias(c)
            for c in ("recency_days", "frequency", "monetary")
        ]
    ).first()

    def bucket(col: str):
        if cuts is None or cuts[col] is None:
            return F.lit(None).cast("int")
        b = F.lit(1)
        for c in cuts[col]:
            b = b + F.when(F.col(col) > F.lit(c), 1).otherwise(0)
        return b.cast("int")

    r = (F.lit(6) - bucket("recency_days")).cast("int")
    f = bucket("frequency")
    return base.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        bucket("monetary").alias("m_score"),
        marts.segment_of(r, f).alias("segment"),
    )


def top_products_heavy_hitters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequently ordered products (a top-k report).

    Line counts per product are exact: a partial aggregate per task, one
    shuffle, and a distributed top-k that keeps ``k`` rows per task.
    """
    items = Marketplace(spark, root).items
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("product_id").asc_nulls_last()).limit(k)
