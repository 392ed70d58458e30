"""All six marts, refreshed batch by batch, against builds over the rows received so far."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans import marts, staging
from marketlens.sources import read_raw
from marketlens.streaming import mart_refresh
from marketlens.streaming.mart_refresh import MARTS, SOURCE_TABLES, MartRefresher
from tests.compare import assert_same_frames

BATCHES = 3


def dealt(spark, folder, number: int) -> dict[str, DataFrame]:
    """Rows of one batch; related rows of different tables mostly fall into different ones."""
    tables = {t: read_raw(spark, folder, t) for t in SOURCE_TABLES}
    return {t: df.filter(F.pmod(F.xxhash64(F.lit(t), *df.columns), F.lit(BATCHES)) == number) for t, df in tables.items()}


def rebuilt(received: list[dict[str, DataFrame]]) -> dict[str, DataFrame]:
    raw = {t: reduce(DataFrame.unionByName, [batch[t] for batch in received]) for t in SOURCE_TABLES}
    items, sellers = staging.stage_order_items(raw["order_items"]), staging.stage_sellers(raw["sellers"])
    facts = marts.order_facts(
        staging.stage_orders(raw["shop_orders"]), items, staging.stage_order_payments(raw["order_payments"]),
        staging.stage_order_reviews(raw["order_reviews"]), staging.stage_customers(raw["customers"])).cache()
    return {
        "fct_orders": facts,
        "fct_delivery_performance": marts.delivery_performance(facts, items, sellers),
        "fct_seller_performance": marts.seller_performance(facts, items, sellers),
        "fct_rfm_segments": marts.rfm_segments(facts),
        "fct_customer_ltv": marts.customer_ltv(facts),
        "dim_sellers_scd": marts.seller_scd(raw["seller_location_history"]),
    }


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_every_batch_equals_a_rebuild(spark, request, tmp_path, tables, monkeypatch):
    folder, received = request.getfixturevalue(tables), []
    for number in range(BATCHES):
        received.append(dealt(spark, folder, number))
        refresher = MartRefresher(spark.newSession() if number else spark, str(tmp_path), buckets=2)
        if number:  # the first try stops between two marts
            publish = MartRefresher._publish

            def stop(self, name, *rest):
                if name == ("fct_seller_performance", "fct_rfm_segments")[number - 1]:
                    raise KeyboardInterrupt
                publish(self, name, *rest)

            with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
                patched.setattr(MartRefresher, "_publish", stop)
                refresher.apply(number, received[-1])
        refresher.apply(number, received[-1])
        refresher.apply(number, {})  # finished, so nothing happens
        for name, want in rebuilt(received).items():
            assert_same_frames(refresher.mart(name).select(*want.columns), want)
    rows = {r.table_name: r.row_count for r in refresher.summary().collect()}
    assert rows == {name: refresher.mart(name).count() for name in MARTS}


def test_unchanged_rows_keep_their_stamp(spark, small_dir, tmp_path):
    refresher = MartRefresher(spark, str(tmp_path), buckets=2)
    refresher.apply(0, {t: read_raw(spark, small_dir, t) for t in SOURCE_TABLES})
    before = {name: refresher.mart(name).cache() for name in MARTS}
    first = {name: df.agg(F.max("_loaded_at")).first()[0] for name, df in before.items()}
    order = before["fct_orders"].where("is_delivered and item_count = 1 and total_payment_value is not null").first()
    payment = read_raw(spark, small_dir, "order_payments").where(F.col("order_id") == order.order_id).limit(1)
    refresher.apply(1, {"order_payments": payment})  # paid again: no other mart reads payments
    changed = {name: refresher.mart(name).where(F.col("_loaded_at") > first[name]).collect() for name in MARTS}
    assert [r.order_id for r in changed.pop("fct_orders")] == [order.order_id]
    assert not any(changed.values())


def test_empty_tables(spark, tmp_path):
    refresher = MartRefresher(spark, str(tmp_path), buckets=1)
    refresher.apply(0, {})
    assert [r.row_count for r in refresher.summary().collect()] == [0] * 6


def test_changed_sums(spark):
    old = spark.createDataFrame([("a", 2, 5), ("b", 1, None)], "k string, rows long, v long")
    new = spark.createDataFrame([("a", 3, 4), ("c", 1, 7)], "k string, rows long, v long")
    got = sorted(map(tuple, mart_refresh.changed_sums(old, new, ["k"]).collect()))
    assert got == [("a", 1, -1), ("b", -1, None), ("c", 1, 7)]
