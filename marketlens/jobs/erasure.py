"""Remove the personal data of customers who stopped buying."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions import as_date
from marketlens.jobs.build import MART_NAMESPACE
from marketlens.jobs.context import Marketplace, now_utc
from marketlens.jobs.loading import RAW_NAMESPACE
from marketlens.jobs.refresh import build_marts
from marketlens.plans import erasure, marts
from marketlens.sources import read_raw, remove_replaced, temporary_tables, write_table


@temporary_tables()
def erase_inactive_customers(
    spark: SparkSession, root: str, as_of: str | _dt.date = marts.DEFAULT_AS_OF, retention_days: int = 365,
    raw: str = RAW_NAMESPACE, mart: str = MART_NAMESPACE,
) -> DataFrame:
    """Empty the personal columns of persons without a purchase in the last ``retention_days``.

    Their rows keep customer id and state, so order and delivery figures stay
    the same, and get a new random person id. Stores the cleaned ``customers``
    (with an ``erased`` column) and ``order_reviews`` under ``raw`` and rebuilds
    all marts from them, and deletes the copies that this process stored of these
    tables before; those of earlier runs are left to their owner. The link between old and new person ids
    is never stored.
    The files under ``root`` are only read; whoever owns them deletes them.
    """
    orders = read_raw(spark, root, "shop_orders")
    cleaned = erasure.erase_customers(read_raw(spark, root, "customers"), orders, as_date(as_of), retention_days)
    customers = write_table(cleaned, raw, "customers")
    reviews = write_table(erasure.erase_reviews(read_raw(spark, root, "order_reviews"), orders, customers), raw, "order_reviews")
    source = Marketplace(spark, root, as_date(as_of), replaced={"customers": customers, "order_reviews": reviews})
    built = build_marts(source, source.raw.seller_location_history, mart, now_utc())
    for namespace, table in [(raw, "customers"), (raw, "order_reviews"), *((mart, name) for name in built)]:
        remove_replaced(spark, namespace, table)
    return customers
