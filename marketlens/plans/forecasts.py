"""What to promise and what to stock, from what was known on a date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------- demand

#: Weeks of history behind a forecast, and the fewest that show a trend.
HISTORY_WEEKS, TREND_WEEKS = 52, 8


def lines_by_week(orders: DataFrame, items: DataFrame, products: DataFrame, as_of: _dt.date) -> DataFrame:
    """Order lines per category and week, where week 0 is the seven days up to ``as_of``."""
    dated = orders.where(F.col("order_date") <= F.lit(as_of)).select("order_id", "order_date").distinct()
    sold = items.select("order_id", "product_id").join(dated, "order_id").groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("lines"))
    week = F.floor(F.datediff(F.lit(as_of), "order_date") / 7)
    return (
        sold.join(products.select("product_id", "category").distinct(), "product_id")
        .groupBy("category", week.alias("week")).agg(F.sum("lines").alias("lines"))
    )


def forecast_demand(weekly: DataFrame, as_of: _dt.date, weeks: int) -> DataFrame:
    """Expected lines per category in each of the ``weeks`` after ``as_of``.

    A straight line through all categories' weekly totals gives the level, as
    single categories sell too little to show a trend; each category gets its
    share of the past year. Categories that sold nothing in that year get 0.
    """
    # a row per category and week, then one per category: few, however many lines there are
    everything = Window.partitionBy()
    span = F.greatest(F.lit(1), F.least(F.lit(HISTORY_WEEKS), F.max("week").over(everything))).cast("double")
    recent = F.when(F.col("week") < F.col("_span"), F.col("lines")).otherwise(0)
    own = weekly.withColumn("_span", span).groupBy("category", "_span").agg(
        F.sum(recent).alias("_own"), F.sum(recent * F.col("week")).alias("_moment"))
    total, moment, n = F.sum("_own").over(everything), F.sum("_moment").over(everything), F.col("_span")
    middle = (n - 1) / 2
    per_week = F.when(n >= TREND_WEEKS, (total * middle - moment) / (n * (n * n - 1) / 12)).otherwise(0.0)
    level = own.select(
        "category", F.coalesce(F.try_divide("_own", total), F.lit(0.0)).alias("_share"),
        (total / n + per_week * middle).alias("_now"), per_week.alias("_growth"))
    ahead = level.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return ahead.select(
        "category", F.date_add(F.lit(as_of), F.col("_ahead") * 7 - 6).alias("week_start"),
        (F.col("_share") * F.greatest(F.col("_now") + F.col("_growth") * F.col("_ahead"), F.lit(0.0))).alias("expected_lines"))


# ------------------------------------------------------- delivery promises

#: Days after which an order that can arrive has arrived; younger ones would show only the fast deliveries.
SETTLED_DAYS = 60
#: Deliveries of average speed added to each group, so that small groups stay near the average.
PRIOR = 50
#: Days to promise as long as nothing was delivered.
UNKNOWN_DAYS = 30


def trips(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders with what decides their way: customer state, whether all sellers are in it, and month of the year."""
    origins = (
        items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id").agg(F.min("seller_state").alias("_first"), F.max("seller_state").alias("_last"))
    )
    placed = orders.select("order_id", "customer_id", "order_date", F.to_date("delivered_at").alias("_arrived"))
    known = placed.join(customers.select("customer_id", "customer_state"), "customer_id", "left").join(origins, "order_id", "left")
    local = (F.col("_first") == F.col("customer_state")) & (F.col("_last") == F.col("customer_state"))
    return known.select(
        "order_id", "order_date", "_arrived", F.coalesce("customer_state", F.lit("")).alias("customer_state"),
        F.coalesce(local, F.lit(False)).alias("local"), F.month("order_date").alias("month"))


def settled_deliveries(travelled: DataFrame, as_of: _dt.date) -> DataFrame:
    """Deliveries known at ``as_of``, counted per group and number of days: a small table at any scale."""
    days = F.datediff("_arrived", "order_date")
    old_enough = F.col("order_date") <= F.lit(as_of - _dt.timedelta(days=SETTLED_DAYS))
    return (
        travelled.where(old_enough & (F.col("_arrived") <= F.lit(as_of)) & (days >= 0))
        .groupBy("customer_state", "local", "month", days.alias("days")).agg(F.count(F.lit(1)).alias("n"))
    )


def _pace(deliveries: DataFrame, keys: list[str], expected: Column, name: str) -> DataFrame:
    """How much slower than ``expected`` each group is."""
    slowness = F.sum(F.col("n") * F.col("days") / expected)
    return deliveries.groupBy(*keys).agg(((slowness + PRIOR) / (F.sum("n") + PRIOR)).alias(name))


def promise_dates(travelled: DataFrame, deliveries: DataFrame, as_of: _dt.date, target: float) -> DataFrame:
    """The day by which each order placed after ``as_of`` arrives with the chance ``target``.

    Mean days times the pace of the lane and of the month give the expected
    days; the share of past deliveries within a multiple of those sets the
    multiple. An order with several rows is promised its latest one.
    """
    lane = ["customer_state", "local"]
    mean = deliveries.agg(F.greatest(F.sum(F.col("n") * F.col("days")) / F.sum("n"), F.lit(1.0)).alias("_mean"))
    paced = deliveries.crossJoin(F.broadcast(mean))  # one row
    lanes = _pace(paced, lane, F.col("_mean"), "_lane")
    laned = paced.join(lanes, lane)
    months = _pace(laned, ["month"], F.col("_mean") * F.col("_lane"), "_season")
    usual = F.col("_mean") * F.col("_lane") * F.col("_season")
    multiple = laned.join(months, "month").agg(
        F.percentile(F.col("days") / usual, F.lit(target), F.col("n")).alias("_multiple"), F.first("_mean").alias("_mean"))
    later = travelled.where(F.col("order_date") > F.lit(as_of)).groupBy("order_id").agg(
        F.max(F.struct("order_date", "customer_state", "local", "month")).alias("_o")).select("order_id", "_o.*")
    asked = later.join(lanes, lane, "left").join(months, "month", "left").fillna(1.0, ["_lane", "_season"]).crossJoin(F.broadcast(multiple))
    days = F.coalesce(F.floor(usual * F.col("_multiple") + 1e-9), F.lit(UNKNOWN_DAYS)).cast("int")
    return asked.select("order_id", F.date_add("order_date", days).alias("promised_date"))
