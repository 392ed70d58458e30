"""Which customers' personal data has to go, and what is left of their rows."""

from __future__ import annotations

import datetime as _dt
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


@F.pandas_udf(BinaryType())
def _random_id(rows: pd.Series) -> pd.Series:
    """Ids from the system's random source: no seed in any plan or log leads back to them."""
    return rows.map(lambda _: uuid.uuid4().bytes)


#: What parts customers rows into persons. Rows without a person id stand for themselves.
_PERSON = ("customer_unique_id", "_alone")


def _by_person(column: str) -> Column:
    return F.max(column).over(Window.partitionBy(*_PERSON))


def _judge_persons(customers: DataFrame, orders: DataFrame, as_of: _dt.date, retention_days: int) -> DataFrame:
    bought = orders.groupBy("customer_id").agg(F.to_date(F.max("order_purchase_timestamp")).alias("_own_last"))
    rows = customers.withColumn("_alone", F.when(F.col("customer_unique_id").isNull(), F.col("customer_id"))).join(bought, "customer_id", "left")
    since = F.lit(as_of - _dt.timedelta(days=retention_days))
    return rows.withColumn("erased", ~F.coalesce(_by_person("_own_last") > since, F.lit(False)))


def mark_inactive(customers: DataFrame, orders: DataFrame, as_of: _dt.date, retention_days: int) -> DataFrame:
    """The customers with ``erased``: true unless their person bought after the retention period began."""
    return _judge_persons(customers, orders, as_of, retention_days).select(*customers.columns, "erased")


def erase_customers(customers: DataFrame, orders: DataFrame, as_of: _dt.date, retention_days: int) -> DataFrame:
    """``mark_inactive`` with the personal columns of erased rows emptied and their person ids replaced by random ones.

    Every row draws an id, and one of them is chosen where all rows of a person
    meet, so no table links it to the old one. Every run draws anew: store the
    result before use.
    """
    drawn = _judge_persons(customers.withColumn("_drawn", _random_id("customer_id")), orders, as_of, retention_days)
    drawn = drawn.withColumn("_new_id", F.lower(F.hex(_by_person("_drawn"))))

    def kept(column: str):
        return F.when(~F.col("erased"), F.col(column)).alias(column)

    known = F.col("customer_unique_id").isNotNull()
    replaced = {
        "customer_unique_id": F.when(F.col("erased") & known, F.col("_new_id")).otherwise(F.col("customer_unique_id")).alias("customer_unique_id"),
        "customer_zip_code_prefix": kept("customer_zip_code_prefix"),
        "customer_city": kept("customer_city"),
    }
    return drawn.select(*[replaced.get(c, F.col(c)) for c in customers.columns], "erased")


def erase_reviews(reviews: DataFrame, orders: DataFrame, marked: DataFrame) -> DataFrame:
    """Reviews without title and message where the order's customer is erased."""
    gone = orders.join(marked.where("erased").select("customer_id"), "customer_id", "left_semi")
    gone = gone.select("order_id", F.lit(True).alias("_gone")).distinct()
    texts = {c: F.when(F.col("_gone").isNull(), F.col(c)).alias(c) for c in ("review_comment_title", "review_comment_message")}
    return reviews.join(gone, "order_id", "left").select(*[texts.get(c, F.col(c)) for c in reviews.columns])
