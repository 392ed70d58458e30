"""Incremental refreshes: merge newly arrived raw rows instead of rebuilding.

Order facts: each batch of the five order-level raw tables is landed, the
orders it touches are found (by order id, or through a changed customer
alias), and only those orders' fact rows are recomputed from what has landed
in their hash buckets and merged into the fact table. Seller dimension: new change
rows are merged by rebuilding only the sellers they touch.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.upsert import BUCKET, _exists, has_table, read_upserted, table_buckets, upsert_by_key, with_bucket
from marketlens.plans import marts, staging
from marketlens.sources import materialize, raw_schema, temporary_tables
from marketlens.streaming.runner import together

ORDER_TABLES = ("shop_orders", "customers", "order_items", "order_payments", "order_reviews")
#: Which orders a customer alias has, so that a changed alias finds them without a scan of all orders.
ALIAS_ORDERS = "alias_orders"
#: What the rows of a landed table are found by; the others go by order.
_LANDED_BY = {"customers": "customer_id", ALIAS_ORDERS: "customer_id", "sellers": "seller_id", "seller_location_history": "seller_id"}


class OrderFactsRefresher:
    """Keeps an order fact table equal to a full rebuild over all rows received.

    Layout under ``state_root``: ``landing/<table>/batch=<id>`` holds each
    batch's raw rows (rewriting a batch replaces only its own folder), split
    by a hash bucket of the order or customer id, so that a batch reads only
    the buckets it touches. There are as many buckets as the fact table has;
    the smaller batches are beside the whole, the more pay off. ``order_facts`` is the bucketed fact table and ``commits/<id>`` marks a
    finished batch. A rerun skips committed batches, so a restart resumes
    after the last committed one.
    """

    def __init__(self, spark: SparkSession, state_root: str, buckets: int | None = None):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.buckets = buckets

    @property
    def facts_path(self) -> str:
        return f"{self.root}/order_facts"

    def _landing(self, table: str) -> str:
        return f"{self.root}/landing/{table}"

    def committed(self, batch_id: int) -> bool:
        return _exists(self.spark, f"{self.root}/commits/{batch_id}")

    def _bucketed(self, table: str, rows: DataFrame) -> DataFrame:
        return with_bucket(rows, [_LANDED_BY.get(table, "order_id")], table_buckets(self.spark, self.facts_path, self.buckets))

    def _land(self, table: str, batch_id: int, rows: DataFrame) -> None:
        (
            self._bucketed(table, rows).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET)
            .parquet(f"{self._landing(table)}/batch={batch_id}")
        )

    def _landed(self, table: str, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Landed rows with one of the distinct ``keys`` (one column), read from their buckets alone.

        With ``before``, only those of earlier batches.
        """
        schema = raw_schema("shop_orders" if table == ALIAS_ORDERS else table)
        if not _exists(self.spark, self._landing(table)):
            return self.spark.createDataFrame([], schema)
        buckets = [r[0] for r in self._bucketed(table, keys).select(BUCKET).distinct().collect()]
        rows = self.spark.read.parquet(self._landing(table)).filter(F.col(BUCKET).isin(buckets))
        if before is not None:
            rows = rows.filter(F.col("batch") < before)
        return rows.drop("batch", BUCKET).join(keys, keys.columns, "left_semi")

    @temporary_tables()
    def apply(self, batch_id: int, batch: dict[str, DataFrame]) -> None:
        """Land one batch (absent tables count as empty) and merge the touched orders."""
        if self.committed(batch_id):
            return
        self._land_all(batch_id, batch)
        touched = self._touched_orders(batch)
        if touched is not None:
            upsert_by_key(self._order_facts(touched), self.facts_path, ["order_id"], self.buckets, delete_keys=touched)
        self._commit(batch_id)

    def _land_all(self, batch_id: int, batch: dict[str, DataFrame]) -> None:
        if "shop_orders" in batch:
            batch = batch | {ALIAS_ORDERS: batch["shop_orders"].select("customer_id", "order_id")}
        together(*[partial(self._land, table, batch_id, rows) for table, rows in batch.items()])

    def _touched_orders(self, batch: dict[str, DataFrame]) -> DataFrame | None:
        """Ids of orders with new rows, or whose customer has a new row."""
        ids = [
            batch[t].select("order_id")
            for t in ("shop_orders", "order_items", "order_payments", "order_reviews")
            if t in batch
        ]
        if "customers" in batch:
            aliases = batch["customers"].select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
            ids.append(self._landed(ALIAS_ORDERS, aliases).select("order_id"))
        return materialize(reduce(DataFrame.unionByName, ids).filter(F.col("order_id").isNotNull()).distinct()) if ids else None

    def _order_facts(self, touched: DataFrame) -> DataFrame:
        """Fact rows of the touched orders over everything that has landed."""
        orders = self._landed("shop_orders", touched)
        return marts.order_facts(
            staging.stage_orders(orders),
            staging.stage_order_items(self._landed("order_items", touched)),
            staging.stage_order_payments(self._landed("order_payments", touched)),
            staging.latest_scores(self._landed("order_reviews", touched)),
            staging.stage_customers(self._landed("customers", orders.select("customer_id").distinct())),
        )

    def _commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id int").write.mode("overwrite").parquet(
            f"{self.root}/commits/{batch_id}"
        )

    def facts(self) -> DataFrame:
        return read_upserted(self.spark, self.facts_path)


def merge_seller_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of the sellers touched by ``changes``, rebuilt from their old and new rows.

    The existing versions are turned back into change rows (their cleaned
    city and state, and validity start), joined with the new rows, and
    renumbered; a change dated before existing versions is placed by date.
    Untouched sellers are not read beyond the semi-join.
    """
    touched = changes.select("seller_id").distinct()
    old = dim.join(touched, "seller_id", "left_semi").select(
        "seller_id", "seller_city", "seller_state", F.col("valid_from").alias("effective_date")
    )
    return marts.seller_scd(old.unionByName(changes.select(*old.columns)))


def merge_into_dimension(
    spark: SparkSession, path: str, changes: DataFrame, buckets: int | None = None
) -> None:
    """Merge new change rows into the bucketed dimension table at ``path``."""
    dim = read_upserted(spark, path) if has_table(spark, path) else marts.seller_scd(changes.limit(0))
    touched = changes.select("seller_id").distinct()
    upsert_by_key(merge_seller_changes(dim, changes), path, ["seller_id"], buckets, delete_keys=touched)
