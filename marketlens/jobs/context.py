"""Lazily built staged relations and marts over one folder of raw tables."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import marts, staging
from marketlens.sources import RawTables, ensure_checkpoint_dir, materialize


class Marketplace:
    """Staged relations and marts over the raw tables under ``root``.

    Every attribute is a lazy DataFrame built once per instance, so a job
    that needs the order facts several times shares one plan.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of=marts.DEFAULT_AS_OF, reuse_facts: bool = False,
        replaced: dict[str, DataFrame] | None = None,
    ):
        """``reuse_facts`` stores the order facts once for jobs that read them many times.

        ``replaced`` holds raw tables to use instead of those under ``root``, by name.
        """
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root, replaced)
        self.as_of = as_of
        self.reuse_facts = reuse_facts

    # staged relations
    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw.shop_orders)

    @cached_property
    def items(self) -> DataFrame:
        return staging.stage_order_items(self.raw.order_items)

    @cached_property
    def payments(self) -> DataFrame:
        return staging.stage_order_payments(self.raw.order_payments)

    @cached_property
    def reviews(self) -> DataFrame:
        return staging.stage_order_reviews(self.raw.order_reviews)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw.customers)

    @cached_property
    def sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw.sellers)

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.raw.products, self.raw.category_translation)

    @cached_property
    def geolocation(self) -> DataFrame:
        return staging.stage_geolocation(self.raw.geolocation)

    # marts (without _loaded_at)
    @cached_property
    def facts(self) -> DataFrame:
        facts = marts.order_facts(
            self.orders, self.items, self.payments, staging.latest_scores(self.raw.order_reviews), self.customers
        )
        return materialize(facts) if self.reuse_facts else facts

    @cached_property
    def lanes(self) -> DataFrame:
        return marts.delivery_performance(self.facts, self.items, self.sellers)

    @cached_property
    def seller_scores(self) -> DataFrame:
        return marts.seller_performance(self.facts, self.items, self.sellers)

    @cached_property
    def rfm(self) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        return marts.rfm_segments(self.facts, self.as_of)

    @cached_property
    def ltv(self) -> DataFrame:
        return marts.customer_ltv(self.facts, self.as_of)

    @cached_property
    def seller_dim(self) -> DataFrame:
        return marts.seller_scd(self.raw.seller_location_history)


class PublishedMarts:
    """The marts as they were last published, under the names of a ``Marketplace``.

    Metric jobs take it in place of the folder of raw tables, and then rebuild
    nothing: ``metrics.order_metrics(spark, PublishedMarts(spark))``.
    """

    TABLES = {
        "facts": "fct_orders",
        "lanes": "fct_delivery_performance",
        "seller_scores": "fct_seller_performance",
        "rfm": "fct_rfm_segments",
        "ltv": "fct_customer_ltv",
        "seller_dim": "dim_sellers_scd",
    }

    def __init__(self, spark: SparkSession, namespace: str = "marts"):
        self.spark = spark
        self.namespace = namespace

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.TABLES:
            return self.spark.table(f"`{self.namespace}`.`{self.TABLES[name]}`").drop("_loaded_at")
        raise AttributeError(name)


def open_marts(spark: SparkSession, source: str | PublishedMarts, **options) -> Marketplace | PublishedMarts:
    """Published marts as they are, or marts built from the folder of raw tables."""
    return source if isinstance(source, PublishedMarts) else Marketplace(spark, source, **options)


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)
