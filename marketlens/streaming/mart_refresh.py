"""Bring all six marts up to date from newly arrived raw rows.

A batch changes the facts of some orders. What these orders added to sellers,
lanes and customers before is taken off the stored sums, and what they add now
is put on, so the work follows the size of the batch and not that of the tables.
Scores that depend on all customers are placed anew by their cut rows, but only
rows that really differ are written.

Sums must not take the same change twice. A batch's changes are therefore stored
before anything is merged, and every table remembers the last batch it has
taken; after a stop, the job goes on with the tables that lack it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions import MONEY, money, to_double
from marketlens.operators.upsert import has_table, merged_batch, read_keys, read_upserted, upsert_by_key
from marketlens.plans import marts, staging
from marketlens.sources import materialize, raw_schema, temporary_tables
from marketlens.streaming.incremental import ORDER_TABLES, OrderFactsRefresher
from marketlens.streaming.runner import together

SOURCE_TABLES = (*ORDER_TABLES, "sellers", "seller_location_history")
#: The marts and the column whose values find a row's stored version.
MARTS = {
    "fct_orders": "order_id",
    "fct_delivery_performance": "seller_id",
    "fct_seller_performance": "seller_id",
    "fct_rfm_segments": "customer_unique_id",
    "fct_customer_ltv": "customer_unique_id",
    "dim_sellers_scd": "seller_id",
}
_STAMP = "_loaded_at"
#: Running sums and their keys, the first of which finds the stored rows.
_SUMS = {
    "lanes": ["seller_id", "customer_state", "year_month"],
    "sellers": ["seller_id"],
    "customer_days": ["customer_unique_id", "order_date"],
}


def changed_sums(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """By how much the sums per ``keys`` change from ``old`` to ``new``."""
    values = [c for c in new.columns if c not in keys]
    less = old.select(*keys, *[(-F.col(c)).cast(new.schema[c].dataType).alias(c) for c in values])
    return _summed(new.unionByName(less), keys)


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    def total(c: str):
        kind = rows.schema[c].dataType
        return F.sum(c).cast(MONEY if isinstance(kind, DecimalType) else "long").alias(c)

    return rows.groupBy(*keys).agg(*[total(c) for c in rows.columns if c not in keys])


class MartRefresher(OrderFactsRefresher):
    """Keeps all six marts equal to their builds over all rows received.

    ``state_root`` holds, beside the landed rows and commits, the tables of
    ``MARTS`` and the running sums they are made from. Rows may arrive in any
    order and batches be cut anywhere; they are numbered in ascending order. Mart
    rows that a batch doesn't change keep their ``_loaded_at``.
    """

    def __init__(self, spark: SparkSession, state_root: str, buckets: int | None = None, as_of=marts.DEFAULT_AS_OF):
        super().__init__(spark, state_root, buckets)
        self.as_of = as_of

    @property
    def facts_path(self) -> str:
        return self._mart("fct_orders")

    def _mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def mart(self, name: str) -> DataFrame:
        """A mart after the last batch."""
        return read_upserted(self.spark, self._mart(name))

    @temporary_tables()
    def apply(self, batch_id: int, batch: dict[str, DataFrame]) -> None:
        """Take in one batch of raw tables; absent ones count as empty, a finished batch is left out."""
        if self.committed(batch_id):
            return
        changes = self._changes(batch_id, batch)
        together(
            lambda: self._publish("fct_orders", changes["facts"], changes["orders"], batch_id),
            lambda: self._merge(f"{self.root}/sums/seller_products", changes["products"], changes["products"], ["seller_id", "product_id"], batch_id),
            lambda: self._refresh_by_seller("fct_delivery_performance", "lanes", marts.finish_lanes, changes, batch_id),
            lambda: self._refresh_by_seller("fct_seller_performance", "sellers", marts.finish_sellers, changes, batch_id),
            lambda: self._refresh_customers(changes["customer_days"], batch_id),
            lambda: self._publish("dim_sellers_scd", marts.seller_scd(self._landed("seller_location_history", changes["relocated"])),
                                  changes["relocated"], batch_id),
        )
        self._commit(batch_id)

    def _refresh_by_seller(self, mart: str, sums: str, finish: Callable, changes: dict[str, DataFrame], batch_id: int) -> None:
        path = self._add(sums, changes[sums], batch_id)
        # a new seller row changes the seller's state in all its rows
        touched = materialize(changes[sums].select("seller_id").union(changes["seller_ids"]).distinct())
        rows = finish(read_keys(path, touched, changes[sums]), staging.stage_sellers(self._landed("sellers", touched)))
        self._publish(mart, rows, touched, batch_id)

    def _refresh_customers(self, change: DataFrame, batch_id: int) -> None:
        path = self._add("customer_days", change, batch_id)
        touched = materialize(change.select("customer_unique_id").distinct())
        self._publish("fct_customer_ltv", marts.ltv_from_days(read_keys(path, touched, change), self.as_of), touched, batch_id)
        if merged_batch(self.spark, self._mart("fct_rfm_segments")) != batch_id:
            totals = marts.totals_from_days(read_upserted(self.spark, path))
            scored = marts.score_rfm(marts.rfm_measures(totals, F.lit(marts.as_date(self.as_of))))
            self._publish("fct_rfm_segments", scored, None, batch_id)

    def _changes(self, batch_id: int, batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """What a batch changes, stored before any mart is, and read again after a stop."""
        names = ("orders", "facts", "products", "lanes", "sellers", "customer_days", "seller_ids", "relocated")
        folder = f"{self.root}/changes"
        if merged_batch(self.spark, f"{folder}/ready") == batch_id:
            return {name: self.spark.read.parquet(f"{folder}/{name}") for name in names}
        self._land_all(batch_id, batch)
        batch = {t: batch[t] if t in batch else self.spark.createDataFrame([], raw_schema(t)) for t in SOURCE_TABLES}
        orders = self._touched_orders(batch)
        facts = materialize(self._order_facts(orders))
        before = materialize(read_keys(self.facts_path, orders, facts).select(*facts.columns))
        lines, lines_before = (staging.stage_order_items(self._landed("order_items", orders, b)) for b in (None, batch_id))
        pairs = staging.stage_order_items(batch["order_items"]).select("seller_id", "product_id").distinct()
        known = read_keys(f"{self.root}/sums/seller_products", pairs, pairs)
        pairs = materialize(pairs.join(known, ["seller_id", "product_id"], "left_anti"))
        sellers = changed_sums(marts.seller_sums(before, lines_before), marts.seller_sums(facts, lines), _SUMS["sellers"])
        found = {
            "orders": orders,
            "facts": facts,
            "products": pairs,
            "lanes": changed_sums(marts.lane_partials(before, lines_before), marts.lane_partials(facts, lines), _SUMS["lanes"]),
            # each product is new to a seller once, so these counts add up too
            "sellers": sellers.join(pairs.groupBy("seller_id").agg(F.count("*").alias("distinct_products")), "seller_id", "left")
            .fillna(0, "distinct_products"),
            "customer_days": changed_sums(marts.customer_days(before), marts.customer_days(facts), _SUMS["customer_days"]),
            "seller_ids": batch["sellers"].select("seller_id").distinct(),
            "relocated": batch["seller_location_history"].select("seller_id").distinct(),
        }
        together(*[partial(found[name].write.mode("overwrite").parquet, f"{folder}/{name}") for name in names])
        upsert_by_key(self.spark.createDataFrame([(0,)], "id int"), f"{folder}/ready", ["id"], 1, batch=batch_id)
        return {name: self.spark.read.parquet(f"{folder}/{name}") for name in names}

    def _merge(self, path: str, rows: DataFrame, touched: DataFrame | None, keys: list[str], batch_id: int) -> None:
        upsert_by_key(rows, path, keys, self.buckets, delete_keys=touched, batch=batch_id)

    def _add(self, name: str, change: DataFrame, batch_id: int) -> str:
        """Add a batch's change to stored sums, found by their first key; keys without rows go."""
        path, keys = f"{self.root}/sums/{name}", _SUMS[name]
        if merged_batch(self.spark, path) != batch_id:
            touched = change.select(keys[0]).distinct()
            sums = _summed(read_keys(path, touched, change).unionByName(change), keys)
            count = next(c for c in ("rows", "orders", "total_orders") if c in change.columns)
            self._merge(path, sums.where(F.col(count) > 0), touched, keys[:1], batch_id)
        return path

    def _publish(self, name: str, rows: DataFrame, touched: DataFrame | None, batch_id: int) -> None:
        """Replace the mart's rows of the ``touched`` keys, or all, by ``rows``; those that stay the same keep their stamp."""
        path, key = self._mart(name), MARTS[name]
        if merged_batch(self.spark, path) == batch_id:
            return
        stamped = marts.stamp_loaded_at(rows)
        if not has_table(self.spark, path):
            self._merge(path, stamped, None, [key], batch_id)
            return
        stored = read_upserted(self.spark, path) if touched is None else read_keys(path, touched)
        both = stamped.withColumn("_new", F.lit(1)).unionByName(stored.withColumn("_new", F.lit(0)))
        # equal rows meet, however many there are of them before and now; all steps find a key's rows in one place
        states = both.repartition(key).groupBy(*rows.columns).agg(
            F.sum("_new").alias("_now"), F.sum(1 - F.col("_new")).alias("_was"), F.min(_STAMP).alias(_STAMP))
        differs = F.max(F.col("_now") != F.col("_was")).over(Window.partitionBy(key))
        changed = materialize(states.withColumn("_differs", differs).where("_differs"))
        fresh = changed.where("_now > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_now").cast("int"))))
        self._merge(path, fresh.select(*rows.columns, _STAMP), changed.select(key), [key], batch_id)

    def summary(self) -> DataFrame:
        """Rows of each mart, and the sum of the measure that says most about it."""
        measures = {
            "fct_orders": "gross_revenue", "fct_delivery_performance": "orders_delivered", "fct_seller_performance": "total_revenue",
            "fct_rfm_segments": "monetary", "fct_customer_ltv": "total_revenue", "dim_sellers_scd": "version_number"}
        rows = [self.mart(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), to_double(F.sum(money(column))).alias("total"))
                for name, column in measures.items()]
        return reduce(DataFrame.unionByName, rows)
