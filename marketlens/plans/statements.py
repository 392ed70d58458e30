"""What each seller is due of the money received for an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions import money

_CENTS = DecimalType(18, 0)


def cents(amount: str) -> Column:
    """A money column as a whole number of cents."""
    return F.round(money(amount) * 100, 0).cast(_CENTS)


def split_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order and seller: the seller's sales in the order and part of what was paid.

    Parts follow the sales and add up to the payment: each is rounded down to a
    cent, and the cents left over go to the largest dropped fractions. A payment
    without lines keeps a row without a seller; an order without a payment has
    NULL parts. Lines are summed before the join, so an order has one row a seller.
    """
    sales = items.groupBy("order_id", "seller_id").agg(F.sum(money("item_total")).cast("double").alias("gross_revenue"))
    both = sales.join(payments.select("order_id", "total_payment_value"), "order_id", "full")
    order = Window.partitionBy("order_id")
    own = F.greatest(F.coalesce(cents("gross_revenue"), F.lit(0).cast(_CENTS)), F.lit(0).cast(_CENTS))
    weighed = both.withColumns({"_paid": cents("total_payment_value"), "_own": own})
    # without any sales all sellers weigh the same
    weighed = weighed.withColumn("_own", F.when(F.max("_own").over(order) > 0, F.col("_own")).otherwise(F.lit(1)).cast(_CENTS))
    weighed = weighed.withColumn("_all", F.sum("_own").over(order).cast(_CENTS))
    product = F.col("_paid") * F.col("_own")
    shared = weighed.withColumn("_dropped", F.pmod(product, F.col("_all")))
    shared = shared.withColumn("_part", F.call_function("div", product - F.col("_dropped"), F.col("_all")))
    left = F.col("_paid") - F.sum("_part").over(order)
    place = F.row_number().over(order.orderBy(F.desc("_dropped"), F.asc("seller_id")))
    part = F.col("_part") + F.when(place <= left, 1).otherwise(0)
    return shared.select("order_id", "seller_id", "gross_revenue", (part.cast("double") / 100).alias("paid_value"))
