"""Raw rows that break a column rule, told apart from those fit for the marts.

Every function returns its table with a ``reason`` column that is NULL for
accepted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Per table, the columns without which a row cannot be used.
NEEDED = {
    "order_items": ("product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "customers": ("customer_unique_id",),
    "shop_orders": ("order_id", "customer_id"),
}


def missing_key(table: str) -> Column:
    """``missing_key`` where a needed column of ``table`` is NULL."""
    present = F.lit(True)
    for column in NEEDED[table]:
        present &= F.col(column).isNotNull()
    return F.when(~present, "missing_key")


def judge_rows(df: DataFrame, table: str) -> DataFrame:
    """Apply the rules that look at one row only."""
    reason = missing_key(table)
    if table == "order_items":
        reason = F.coalesce(reason, F.when(F.col("price").isNull(), "missing_price"))
    if table == "order_reviews":
        valid = F.coalesce(F.col("review_score").between(1, 5), F.lit(False))
        reason = F.coalesce(reason, F.when(~valid, "bad_score"))
    return df.withColumn("reason", reason)


def mark_repeats(df: DataFrame) -> DataFrame:
    """``repeated`` for all but one of the rows that are equal in every column.

    Copies are counted within each partition of the scan before they meet, so
    a row that makes up much of the table stays spread over many tasks.
    """
    columns = df.columns
    counted = df.withColumn("_part", F.spark_partition_id()).groupBy(*columns, "_part").agg(F.count(F.lit(1)).alias("_n"))
    first = F.row_number().over(Window.partitionBy(*columns).orderBy("_part")) == 1
    copies = counted.withColumn("_first", first).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n")))
    return copies.select(*columns, F.when(~(F.col("_first") & (F.col("_copy") == 1)), "repeated").alias("reason"))


def judge_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Apply all order rules in turn; ``customers`` and ``items`` are the accepted rows."""
    keyed = orders.withColumn("reason", missing_key("shop_orders"))
    single = mark_repeats(keyed.where("reason IS NULL").drop("reason"))
    conflicts = single.where("reason IS NULL").groupBy(F.col("order_id").alias("_order")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    known = customers.select(F.col("customer_id").alias("_customer")).distinct()
    sold = items.select(F.col("order_id").alias("_sold")).distinct()
    later = (
        F.when(F.col("_order").isNotNull(), "conflicting")
        .when(F.col("_customer").isNull(), "unknown_customer")
        .when((F.col("order_status") == "delivered") & F.col("_sold").isNull(), "no_items")
    )
    judged = (
        single.join(conflicts, F.col("order_id") == F.col("_order"), "left")
        .join(sold, F.col("order_id") == F.col("_sold"), "left")
        .join(known, F.col("customer_id") == F.col("_customer"), "left")
        .select(*orders.columns, F.coalesce("reason", later).alias("reason"))
    )
    return judged.unionByName(keyed.where("reason IS NOT NULL"))
