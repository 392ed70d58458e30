"""Streaming jobs: files arrive in several batches across restarts; results equal one batch run.

The arrivals are cut from the sf0.01 tables: rows are dealt into numbered
files, some in file order and some shuffled, so older rows arrive after
newer ones.
"""

from __future__ import annotations

import os
import tempfile
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.plans import marts, staging
from marketlens.sources import read_raw, store_by_key
from marketlens.streaming import jobs as streams
from marketlens.streaming.runner import checkpoint_path
from tests.compare import assert_same_frames


def land(spark, sf_dir, table, parts, shuffled):
    folder = tempfile.mkdtemp(prefix=f"arrivals-{table}-")
    df = read_raw(spark, sf_dir, table)
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)) if shuffled
                         else F.floor(F.percent_rank().over(Window.orderBy(
                             F.monotonically_increasing_id())) * parts * 0.999).cast("int"))
    rows = rows.cache()
    return folder, rows, df


def arrive(rows, folder, i):
    rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival{i}")


@pytest.mark.parametrize("table,job,shuffled", [
    ("shop_orders", "ingest", False),
    ("order_reviews", "reviews", True),
    ("order_payments", "payments", True),
    ("shop_orders", "late_rate", False),
    ("seller_location_history", "scd", True),
])
def test_restarts_converge_to_batch_result(spark, sf_dir, table, job, shuffled):
    folder, rows, raw = land(spark, sf_dir, table, 3, shuffled)
    source = f"{folder}/arrival*/*.parquet"
    run = {
        "ingest": lambda: streams.ingest_raw_orders(spark, source, max_files=1),
        "reviews": lambda: streams.latest_reviews(spark, source, max_files=1),
        "payments": lambda: streams.payment_totals(spark, source, max_files=1),
        "late_rate": lambda: streams.late_rate_by_month(spark, source, max_files=1),
        "scd": lambda: streams.seller_dimension_stream(spark, source, max_files=1),
    }[job]
    for i in range(3):  # each arrival is processed by a fresh run that resumes from the checkpoint
        arrive(rows, folder, i)
        out = run()
    again = run()  # nothing new arrived: same table
    want = {
        "ingest": lambda: raw,
        "reviews": lambda: staging.stage_order_reviews(raw),
        "payments": lambda: staging.stage_order_payments(raw),
        "late_rate": lambda: staging.stage_orders(raw).groupBy(
            F.trunc("order_date", "month").alias("order_month")).agg(
            F.count(F.lit(1)).alias("count_orders"),
            F.count_if(F.col("delay_days") > 0).alias("count_late_orders"),
            (F.count_if(F.col("delay_days") > 0) / F.count(F.lit(1))).alias("late_rate")),
        "scd": lambda: marts.seller_scd(raw),
    }[job]()
    assert_same_frames(out, want)
    assert_same_frames(again, want)
    rows.unpersist()


def test_delivery_performance_stream_equals_rebuild(spark, sf_dir):
    folder, rows, raw = land(spark, sf_dir, "shop_orders", 2, False)
    source = f"{folder}/arrival*/*.parquet"
    from marketlens.jobs.context import Marketplace

    mp = Marketplace(spark, sf_dir)
    for i in range(2):
        arrive(rows, folder, i)
        out = streams.delivery_performance_stream(
            spark, source, mp.customers, mp.items, mp.reviews, mp.sellers, max_files=1)
    assert_same_frames(out, mp.lanes)
    rows.unpersist()


def test_hourly_counts_equal_batch(spark, sf_dir):
    folder, rows, raw = land(spark, sf_dir, "shop_orders", 2, False)
    source = f"{folder}/arrival*/*.parquet"
    from marketlens.jobs.context import Marketplace

    mp = Marketplace(spark, sf_dir)
    for i in range(2):
        arrive(rows, folder, i)
        out = streams.hourly_orders_by_state(spark, source, mp.customers, max_files=1)
    o = mp.orders.join(mp.customers.select("customer_id", "customer_state"), "customer_id", "left")
    start = F.date_trunc("hour", F.col("purchased_at")).cast("timestamp_ntz")
    want = o.groupBy(start.alias("window_start"), "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_delivered")).alias("delivered_orders"))
    assert_same_frames(out.select("window_start", "customer_state", "orders", "delivered_orders"),
                       want)
    rows.unpersist()


def test_hourly_orders_count_however_late_they_arrive(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-late-")
    orders = read_raw(spark, sf_dir, "shop_orders")
    customers = staging.stage_customers(read_raw(spark, sf_dir, "customers"))
    recent = F.year("order_purchase_timestamp") == 2018
    for i, rows in enumerate((orders.filter(recent), orders.filter(~recent))):
        rows.coalesce(1).write.parquet(f"{folder}/arrival{i}")
        out = streams.hourly_orders_by_state(spark, f"{folder}/arrival*/*.parquet", customers)
    assert out.agg(F.sum("orders")).first()[0] == staging.stage_orders(orders).count()


def test_reviews_and_payments_keep_no_stream_state(spark, small_dir):
    for job, table in ((streams.latest_reviews, "order_reviews"), (streams.payment_totals, "order_payments")):
        folder = tempfile.mkdtemp(prefix="arrivals-stateless-")
        read_raw(spark, small_dir, table).coalesce(1).write.parquet(f"{folder}/arrival0")
        source = f"{folder}/arrival*/*.parquet"
        assert job(spark, source).count() > 0
        name = {"order_reviews": "review_winners", "order_payments": "payment_sums"}[table]
        progress = urlparse(checkpoint_path(spark, name, source)).path
        assert os.path.isdir(f"{progress}/commits") and not os.path.isdir(f"{progress}/state")


def test_payments_of_a_replayed_batch_count_once(spark, small_dir, monkeypatch):
    folder = tempfile.mkdtemp(prefix="arrivals-replay-")
    raw = read_raw(spark, small_dir, "order_payments")
    raw.coalesce(1).write.parquet(f"{folder}/arrival0")
    merge = streams.upsert_by_key

    def stop_after_merge(*args, **options):
        merge(*args, **options)
        raise RuntimeError("stopped")  # the table has the batch, the progress doesn't

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(streams, "upsert_by_key", stop_after_merge)
        streams.payment_totals(spark, f"{folder}/arrival*/*.parquet")
    assert_same_frames(streams.payment_totals(spark, f"{folder}/arrival*/*.parquet"), staging.stage_order_payments(raw))


def test_tables_stored_by_key_are_not_shuffled_again(spark, small_dir):
    stored = store_by_key(staging.stage_customers(read_raw(spark, small_dir, "customers")), "customer_id", "test_customers")
    folder = tempfile.mkdtemp(prefix="arrivals-plan-")
    read_raw(spark, small_dir, "shop_orders").coalesce(1).write.parquet(f"{folder}/a")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = streams.read_stream(spark, f"{folder}/*/*.parquet", "shop_orders").join(stored, "customer_id", "left")
        query = joined.writeStream.format("noop").option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
        query.awaitTermination()
        plan = query._jsq.explainInternal(False).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1, plan
