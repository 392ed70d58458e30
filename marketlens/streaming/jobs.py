"""Streaming jobs: raw files are read as they arrive and marts are kept current.

Each job reads new files under a source location (a folder or a glob of
Parquet files), keeps its progress and operator state in a checkpoint folder
under the session's checkpoint directory, and writes to a table under the
warehouse. Jobs with few groups run Structured Streaming aggregations in update
mode; those with a row per order merge each batch with the stored rows instead,
so that the stream keeps no state of every order ever seen. Both upsert the
changed rows in ``foreachBatch``, where each upsert rewrites only the touched
hash buckets, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import month_start
from marketlens.operators.upsert import merged_batch, read_keys, read_upserted, upsert_by_key
from marketlens.plans import marts, staging
from marketlens.sources import RawTables, discard, materialize, raw_schema, store_by_key
from marketlens.streaming.runner import checkpoint_path, run_until_caught_up, sink_path, source_tag


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Arriving Parquet files of one raw table, with its declared schema."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def table_files(root: str, table: str) -> str:
    """Source location of a raw table's files under ``root``."""
    return f"{root.rstrip('/')}/{table}*.parquet"


# ------------------------------------------------------------------- ingest


def ingest_raw_orders(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Append every arriving raw order row, unchanged, to the raw orders table.

    The file sink records committed files in its own log, so after any
    number of stops and restarts the table holds each input row exactly as
    often as it arrived.
    """
    out = sink_path(spark, "raw_orders", source)
    writer = (
        read_stream(spark, source, "shop_orders", max_files)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint_path(spark, "raw_orders", source))
        .outputMode("append")
    )
    run_until_caught_up(writer)
    return spark.read.parquet(out)


def stream_raw_orders_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw order files under ``root`` into the raw orders table."""
    return ingest_raw_orders(spark, table_files(root, "shop_orders"))


# ------------------------------------------------------- keyed upsert streams


def _upsert_stream(
    updates: DataFrame,
    name: str,
    source: str,
    keys: list[str],
    finish,
    buckets: int | None = None,
) -> DataFrame:
    spark = updates.sparkSession
    out = sink_path(spark, name, source)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_by_key(finish(batch), out, keys, buckets)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path(spark, name, source))
        .foreachBatch(merge)
    )
    run_until_caught_up(writer)
    return read_upserted(spark, out)


def _merge_stream(
    rows: DataFrame, name: str, source: str, key: str, first: list[Column], again: list[Column]
) -> DataFrame:
    """Aggregate each batch by ``key`` and merge it with the stored aggregates, once each.

    ``first`` are the aggregates of arriving rows, ``again`` those that join
    stored and new ones.
    """
    spark = rows.sparkSession
    out = sink_path(spark, name, source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = merged_batch(spark, out)
        if done is not None and done >= batch_id:
            return
        new = materialize(batch.groupBy(key).agg(*first))
        both = read_keys(out, new.select(key), new).unionByName(new)
        upsert_by_key(both.groupBy(key).agg(*again), out, [key], batch=batch_id)
        discard(new)

    run_until_caught_up(rows.writeStream.option("checkpointLocation", checkpoint_path(spark, name, source)).foreachBatch(merge))
    return read_upserted(spark, out)


def latest_reviews(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Keep each order's latest review current as raw reviews arrive.

    The winning review per order is the minimum of a sort key (see
    ``staging.review_winner_key``), which is stored with it, so a
    late-arriving older review never replaces a newer one and the result
    does not depend on batch boundaries.
    """
    stream = staging.usable_reviews(read_stream(spark, source, "order_reviews", max_files))
    winners = _merge_stream(stream, "review_winners", source, "order_id",
                            [F.min(staging.review_winner_key()).alias("_w")], [F.min("_w").alias("_w")])
    return staging.finish_latest_review(winners)


def stream_latest_review(spark: SparkSession, root: str) -> DataFrame:
    """Latest review per order from the raw review files under ``root``."""
    return latest_reviews(spark, table_files(root, "order_reviews"))


def payment_totals(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Per-order payment totals, installments and primary type as payments arrive."""
    stream = staging.clean_payments(read_stream(spark, source, "order_payments", max_files))
    again = [F.sum("_total").cast("decimal(34,6)").alias("_total"), F.max("max_installments").alias("max_installments"),
             F.min("_winner").alias("_winner"), F.sum("payment_row_count").alias("payment_row_count")]
    return staging.finish_payment_rollup(
        _merge_stream(stream, "payment_sums", source, "order_id", staging.payment_rollup_aggs(), again))


def stream_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payment rollup per order from the raw payment files under ``root``."""
    return payment_totals(spark, table_files(root, "order_payments"))


def late_rate_by_month(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Monthly order and late counts as raw orders arrive, late rows included.

    The state holds one row per purchase month, so it stays small without
    a watermark and no late row is ever dropped.
    """
    orders = staging.stage_orders(read_stream(spark, source, "shop_orders", max_files))
    updates = orders.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("count_orders"),
        F.count_if(F.col("delay_days") > 0).alias("count_late_orders"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("late_rate", F.col("count_late_orders") / F.col("count_orders"))

    return _upsert_stream(updates, "late_rate_by_month", source, ["order_month"], finish, 1)


def stream_late_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly late rate from the raw order files under ``root``."""
    return late_rate_by_month(spark, table_files(root, "shop_orders"))


def hourly_orders_by_state(
    spark: SparkSession, source: str, customers: DataFrame, max_files: int | None = None
) -> DataFrame:
    """Hourly event-time order counts per customer state.

    Orders join the staged customers (a static table) on the alias id, by which
    it is stored first. The state holds one row per hour and state, so it stays small without a
    watermark, and orders count however late they arrive.
    """
    orders = staging.stage_orders(read_stream(spark, source, "shop_orders", max_files))
    ts = F.col("purchased_at")
    hour_start = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
    cust = store_by_key(customers.select("customer_id", "customer_state"), "customer_id", f"hourly_customers_{source_tag(source)}")
    joined = orders.withColumn("window_start", hour_start).join(cust, "customer_id", "left")
    updates = joined.groupBy("window_start", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "customer_state",
            "orders",
            "delivered_orders",
        )

    return _upsert_stream(
        updates, "hourly_orders_by_state", source, ["window_start", "customer_state"], finish
    )


def stream_hourly_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Hourly orders per state from the raw order files under ``root``."""
    customers = staging.stage_customers(RawTables(spark, root).customers)
    return hourly_orders_by_state(spark, table_files(root, "shop_orders"), customers)


def delivery_performance_stream(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    sellers: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the delivery performance mart current as orders arrive.

    Arriving orders are staged, joined to the static customers, latest
    reviews and order lines (each stored by its join key at start, so that a
    batch shuffles only its own rows), and summed per (seller, customer state,
    month) in the aggregation state. Each batch upserts the changed partial
    sums, then recomputes and upserts only the lane rows built from them.
    """
    orders = staging.stage_orders(read_stream(spark, source, "shop_orders", max_files))
    tag = source_tag(source)
    aliases = store_by_key(customers.select("customer_id", "customer_state"), "customer_id", f"lane_customers_{tag}")
    latest_scores = store_by_key(reviews.select("order_id", "review_score"), "order_id", f"lane_scores_{tag}")
    lines = store_by_key(items.select("order_id", "seller_id"), "order_id", f"lane_lines_{tag}")
    facts_like = (
        orders.filter(F.col("is_delivered"))
        .join(aliases, "customer_id", "left")
        .join(latest_scores, "order_id", "left")
        .withColumn("is_late", F.col("delay_days") > 0)
    )
    updates = marts.lane_partials(facts_like, lines)
    partial_keys = ["seller_id", "customer_state", "year_month"]
    out = sink_path(spark, "delivery_performance", source)
    partials_path = sink_path(spark, "delivery_performance_partials", source)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_by_key(batch, partials_path, partial_keys)
        touched = batch.select(*partial_keys).distinct()
        stored = read_upserted(spark, partials_path).alias("_p")
        cond = [F.col(f"_p.{k}").eqNullSafe(F.col(f"_t.{k}")) for k in partial_keys]
        affected = stored.join(touched.alias("_t"), cond, "left_semi")
        lanes = marts.finish_lanes(affected, sellers)
        upsert_by_key(lanes, out, partial_keys, delete_keys=touched)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path(spark, "delivery_performance", source))
        .foreachBatch(merge)
    )
    run_until_caught_up(writer)
    return read_upserted(spark, out)


def stream_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery performance mart kept current from the raw order files under ``root``."""
    raw = RawTables(spark, root)
    return delivery_performance_stream(
        spark,
        table_files(root, "shop_orders"),
        staging.stage_customers(raw.customers),
        staging.stage_order_items(raw.order_items),
        staging.stage_order_reviews(raw.order_reviews),
        staging.stage_sellers(raw.sellers),
    )


def seller_dimension_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Maintain the type-2 seller dimension from a stream of location changes.

    Each batch appends its changes to a change-log table, then rebuilds the
    versions of the sellers it touched from their full log and replaces
    those sellers' rows, so a late change dated before existing versions is
    placed by date and later versions are renumbered and re-closed.
    """
    log_path = sink_path(spark, "seller_change_log", source)
    out = sink_path(spark, "seller_dimension", source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # one folder per batch: replaying a batch overwrites its own rows only
        batch.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        log = spark.read.parquet(log_path).drop("batch")
        touched = batch.select("seller_id").distinct()
        history = log.join(touched, "seller_id", "left_semi")
        upsert_by_key(marts.seller_scd(history), out, ["seller_id"], delete_keys=touched)

    writer = (
        read_stream(spark, source, "seller_location_history", max_files)
        .writeStream.option("checkpointLocation", checkpoint_path(spark, "seller_dimension", source))
        .foreachBatch(merge)
    )
    run_until_caught_up(writer)
    return read_upserted(spark, out)


def stream_seller_scd(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension kept current from the change-log files under ``root``."""
    return seller_dimension_stream(spark, table_files(root, "seller_location_history"))
