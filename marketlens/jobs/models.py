"""Model jobs: customer clusters, scores of customers and orders, and forecasts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions import as_date
from marketlens.jobs.context import Marketplace
from marketlens.plans import forecasts, insights, models
from marketlens.sources import materialize


def customer_rfm_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Five k-means clusters of scored customers on standardized R, ln F and ln(1+M)."""
    points = models.standardized_rfm_points(Marketplace(spark, root).rfm)
    # the Lloyd rounds read the points many times; cut their lineage once
    points = materialize(points)
    return models.kmeans_fixed_point(points, k=5)


def repeat_purchase_model(
    spark: SparkSession, root: str, as_of: str | _dt.date = "2018-04-20", horizon: int = 180
) -> DataFrame:
    """The chance that each customer seen by ``as_of`` orders again within ``horizon`` days."""
    return insights.repeat_purchase_scores(Marketplace(spark, root).facts, as_date(as_of), horizon)


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery probability for held-out delivered orders."""
    mp = Marketplace(spark, root)
    features = models.late_delivery_features(mp.facts, mp.items, mp.sellers)
    return models.late_delivery_model(materialize(features))


def demand_forecast(spark: SparkSession, root: str, as_of: str | _dt.date = "2018-07-22", weeks: int = 12) -> DataFrame:
    """Expected order lines per product category in each of the next ``weeks``."""
    mp = Marketplace(spark, root)
    weekly = forecasts.lines_by_week(mp.orders, mp.items, mp.products, as_date(as_of))
    return forecasts.forecast_demand(weekly, as_date(as_of), weeks)


def delivery_promise_model(
    spark: SparkSession, root: str, as_of: str | _dt.date = "2018-06-30", target: float = 0.9
) -> DataFrame:
    """A date for each order placed after ``as_of`` by which it arrives with the chance ``target``."""
    mp = Marketplace(spark, root)
    travelled = forecasts.trips(mp.orders, mp.customers, mp.items, mp.sellers)
    deliveries = materialize(forecasts.settled_deliveries(travelled, as_date(as_of)), "settled-deliveries")
    return forecasts.promise_dates(travelled, deliveries, as_date(as_of), target)
