"""Forecasts against what followed, and against changes of what was not known yet."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import models
from marketlens.jobs.context import Marketplace
from marketlens.plans import forecasts


def test_demand_beats_repeating_the_last_weeks(spark, sf_dir):
    as_of = dt.date(2018, 7, 22)
    mp = Marketplace(spark, sf_dir)
    lines = (
        mp.items.join(mp.orders.select("order_id", "order_date").distinct(), "order_id").join(mp.products, "product_id")
        .select("category", "order_date").collect())
    rows = models.demand_forecast(spark, sf_dir).collect()
    known = {r.category for r in lines if r.order_date <= as_of}
    starts = {as_of + dt.timedelta(days=1 + 7 * k) for k in range(12)}
    assert {(r.category, r.week_start) for r in rows} == {(c, s) for c in known for s in starts} and len(rows) == 12 * len(known)
    assert all(r.expected_lines >= 0 for r in rows)
    expected, actual, repeated = Counter(), Counter(), Counter()
    for r in rows:
        expected[r.category] += r.expected_lines
    for r in lines:
        actual[r.category] += 0 < (r.order_date - as_of).days <= 84
        repeated[r.category] += (0 <= (as_of - r.order_date).days < 56) * 12 / 8
    assert sum(abs(expected[c] - actual[c]) for c in known) < sum(abs(repeated[c] - actual[c]) for c in known)


def test_demand_follows_a_straight_line(spark):
    day = dt.date(2020, 1, 5)
    weekly = spark.createDataFrame(
        [(c, w, n * (30 - w)) for w in range(21) for c, n in (("a", 3), ("b", 1))] + [("old", 20, 5)], "category string, week long, lines long")
    got = {(r.category, (r.week_start - day).days): r.expected_lines for r in forecasts.forecast_demand(weekly, day, 2).collect()}
    assert got == pytest.approx({("a", 1): 93, ("b", 1): 31, ("old", 1): 0, ("a", 8): 96, ("b", 8): 32, ("old", 8): 0})
    one = forecasts.forecast_demand(spark.createDataFrame([("a", 0, 4)], weekly.schema), day, 1).collect()
    assert [tuple(r) for r in one] == [("a", day + dt.timedelta(days=1), 4.0)]


def test_nine_in_ten_arrive_by_the_promised_date(spark, sf_dir):
    as_of = dt.date(2018, 6, 30)
    later = Marketplace(spark, sf_dir).orders.where(F.col("order_date") > F.lit(as_of)).collect()
    promised = dict(models.delivery_promise_model(spark, sf_dir).collect())
    assert set(promised) == {r.order_id for r in later}
    assert all(promised[r.order_id] >= r.order_date for r in later)
    arrived = [r for r in later if r.is_delivered and r.delivered_at]
    assert 0.86 <= sum(r.delivered_at.date() <= promised[r.order_id] for r in arrived) / len(arrived) <= 0.94
    assert sum((promised[r.order_id] - r.estimated_delivery_at.date()).days for r in arrived) < 0


def test_promises_ignore_what_was_not_known(spark, small_dir):
    as_of = dt.date(2018, 3, 31)
    mp = Marketplace(spark, small_dir)
    late = F.to_date("delivered_at") > F.lit(as_of)
    changed = mp.orders.withColumns({
        "order_status": F.lit("canceled"), "is_delivered": F.lit(False), "estimated_delivery_at": F.lit(None).cast("timestamp_ntz"),
        "delivered_at": F.when(~late, F.col("delivered_at"))})

    def promise(orders, day):
        travelled = forecasts.trips(orders, mp.customers, mp.items, mp.sellers)
        return dict(forecasts.promise_dates(travelled, forecasts.settled_deliveries(travelled, day), day, 0.9).collect())

    assert promise(mp.orders, as_of) == promise(changed, as_of) != {}
    # nothing was delivered yet: every order is promised the same number of days
    first = promise(mp.orders, dt.date(2000, 1, 1))
    placed = mp.orders.where("order_date IS NOT NULL").groupBy("order_id").agg(F.max("order_date")).collect()
    assert first == {order: day + dt.timedelta(days=forecasts.UNKNOWN_DAYS) for order, day in placed}
