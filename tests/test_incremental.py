"""Incremental order facts: a later session goes on where the last one stopped, and reads only what it needs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marketlens.jobs.context import Marketplace
from marketlens.operators.upsert import BUCKETS_CONF
from marketlens.sources import read_raw
from marketlens.streaming.incremental import ORDER_TABLES, OrderFactsRefresher
from tests.compare import assert_same_frames


def test_new_session_continues_after_the_last_batch(spark, small_dir, tmp_path):
    """Orders, aliases and their details arrive in different batches, and the bucket setting changes in between."""
    def batch(session, number: int) -> dict:
        tables = {t: read_raw(session, small_dir, t) for t in ORDER_TABLES}
        return {t: df.filter(F.pmod(F.xxhash64(F.lit(t), *df.columns[:2]), F.lit(2)) == number) for t, df in tables.items()}

    OrderFactsRefresher(spark, str(tmp_path), buckets=4).apply(0, batch(spark, 0))
    later = spark.newSession()
    later.conf.set(BUCKETS_CONF, "7")
    refresher = OrderFactsRefresher(later, str(tmp_path))
    assert refresher.committed(0) and not refresher.committed(1)
    refresher.apply(0, {})  # finished, so nothing happens
    refresher.apply(1, batch(later, 1))
    want = Marketplace(spark, small_dir).facts
    columns = [c for c in want.columns if c in refresher.facts().columns and c != "loaded_at"]
    assert_same_frames(refresher.facts().select(columns), want.select(columns))


def test_reads_only_touched_buckets(spark, small_dir, tmp_path):
    refresher = OrderFactsRefresher(spark, str(tmp_path), buckets=8)
    refresher.apply(0, {t: read_raw(spark, small_dir, t) for t in ORDER_TABLES})
    order = read_raw(spark, small_dir, "order_items").first().order_id
    rows = refresher._landed("order_items", spark.createDataFrame([(order,)], "order_id string"))
    assert {r.order_id for r in rows.collect()} == {order}
    plan = rows._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket#\d+ = \d\)?\]", plan), plan
