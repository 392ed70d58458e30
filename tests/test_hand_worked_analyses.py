"""Analyses over a few invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans import analytics


def d(month: int, day: int, year: int = 2020) -> dt.date:
    return dt.date(year, month, day)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


DIM = "seller_id string, seller_version_key string, seller_state string, valid_from date, valid_to date, version_number int"


def test_seller_version_at_purchase(spark):
    """Lines repeat, o2 is staged twice, versions 2 and 3 of s1 overlap, s2 starts late and s9 is unknown."""
    items = spark.createDataFrame(
        [("o1", 1, "s1"), ("o1", 1, "s1"), ("o1", 2, "s2"), ("o2", 1, "s1"), ("o2", 2, "s9"), ("o3", 1, "s2"), ("gone", 1, "s1")],
        "order_id string, order_item_id int, seller_id string")
    orders = spark.createDataFrame([("o1", d(1, 30)), ("o2", d(1, 31)), ("o2", d(1, 31)), ("o3", d(2, 1))], "order_id string, order_date date")
    dim = spark.createDataFrame(
        [("s1", "s1_v1", "AA", d(1, 1), d(1, 30), 1), ("s1", "s1_v2", "BB", d(1, 31), None, 2),
         ("s1", "s1_v3", "CC", d(1, 31), None, 3), ("s2", "s2_v1", "DD", d(2, 1), None, 1)], DIM)
    got = rows(analytics.seller_version_at(items, orders, dim), "order_id", "order_item_id")
    assert got == [
        ("o1", 1, "s1", d(1, 30), "s1_v1", "AA"),
        ("o1", 1, "s1", d(1, 30), "s1_v1", "AA"),
        ("o1", 2, "s2", d(1, 30), None, None),
        ("o2", 1, "s1", d(1, 31), "s1_v3", "CC"),
        ("o2", 2, "s9", d(1, 31), None, None),
        ("o3", 1, "s2", d(2, 1), "s2_v1", "DD"),
    ]


def test_cohort_retention(spark):
    facts = spark.createDataFrame(
        [("u1", d(1, 5), True), ("u1", d(1, 20), True), ("u1", d(3, 1), True), ("u2", d(1, 31), True), ("u2", d(2, 1), False),
         ("u3", d(12, 31, 2019), True), ("u3", d(1, 1), True), (None, d(1, 1), True)],
        "customer_unique_id string, order_date date, is_delivered boolean")
    assert rows(analytics.cohort_retention(facts), "cohort_month", "months_since") == [
        (d(12, 1, 2019), 0, 1, 1, 1.0),
        (d(12, 1, 2019), 1, 1, 1, 1.0),
        (d(1, 1), 0, 2, 2, 1.0),
        (d(1, 1), 2, 1, 2, 0.5),
    ]


PRICED = "customer_unique_id string, order_date date, is_delivered boolean, gross_revenue double"


def test_segment_migration(spark):
    """Five customers buy once in January; in February e buys twice more and f joins.

    Scores (recency, frequency) on 1 February: a 5 1, b 4 2, c 3 3, d 2 4, e 1 5.
    On 1 March, with two customers in each first quintile: e 5 5, f 5 4, a 4 1, b 3 1, c 2 2, d 1 3.
    """
    facts = spark.createDataFrame(
        [("a", d(1, 5), True, 1.0), ("b", d(1, 4), True, 1.0), ("c", d(1, 3), True, 1.0), ("d", d(1, 2), True, 1.0), ("e", d(1, 1), True, 1.0),
         ("e", d(2, 19), True, 1.0), ("e", d(2, 20), True, 1.0), ("f", d(2, 10), True, 1.0),
         ("a", d(2, 25), False, 1.0), ("b", d(2, 25), True, None), ("g", d(3, 2), True, 1.0)], PRICED)
    got = rows(analytics.segment_migration(facts, d(2, 1), d(3, 1)), "from_segment", "to_segment")
    assert got == [
        (None, "Champions", 1),
        ("At Risk", "At Risk", 1),
        ("At Risk", "Champions", 1),
        ("Loyal Customers", "Lost", 1),
        ("Recent Customers", "Potential Loyalists", 1),
        ("Recent Customers", "Recent Customers", 1),
    ]


def test_totals_accumulate_over_scoring_dates(spark):
    facts = spark.createDataFrame(
        [("a", d(1, 1), True, 1.5), ("a", d(1, 31), True, 2.0), ("a", d(3, 1), True, 4.0), ("b", d(2, 1), True, 8.0), ("b", d(5, 1), True, 9.0)], PRICED)
    got = analytics.totals_over_dates(facts, [d(3, 31), d(1, 31), d(2, 28)])
    assert [(*r[:3], float(r[3]), r[4]) for r in rows(got, "customer_unique_id", "as_of")] == [
        ("a", d(1, 31), 2, 3.5, d(1, 31)),
        ("a", d(1, 31), 2, 3.5, d(2, 28)),
        ("a", d(3, 1), 3, 7.5, d(3, 31)),
        ("b", d(2, 1), 1, 8.0, d(2, 28)),
        ("b", d(2, 1), 1, 8.0, d(3, 31)),
    ]


def test_payment_reconciliation(spark):
    """One cent is tolerated, and 1.005 counts as 1.01."""
    facts = spark.createDataFrame(
        [("equal", 10.0, 10.0), ("cent", 10.0, 10.01), ("half", 1.005, 1.02), ("neither", None, None),
         ("over", 10.0, 10.02), ("under", 5.0, 4.5), ("unpaid", 5.0, None), ("unpriced", None, 3.0)],
        "order_id string, gross_revenue double, total_payment_value double").selectExpr("*", "'x' AS order_status")
    assert rows(analytics.payment_reconciliation(facts), "order_id") == [
        ("over", "x", 10.0, 10.02, 0.02),
        ("under", "x", 5.0, 4.5, -0.5),
        ("unpaid", "x", 5.0, None, None),
        ("unpriced", "x", None, 3.0, None),
    ]


def test_top_sellers_by_state(spark):
    """Equal revenue sorts by id, unknown revenue comes last, and sellers without a state form a group."""
    small = [("A", f"m{i}", "x", 1.0) for i in range(8)]
    scores = spark.createDataFrame(
        [("A", "b", "x", 5.0), ("A", "a", "x", 5.0), ("A", "c", "x", None), ("A", "top", "x", 9.0), *small, (None, "n", None, None)],
        "seller_state string, seller_id string, seller_city string, total_revenue double")
    got = rows(analytics.top_sellers_by_state(scores), "seller_state", "seller_rank")
    assert [(r[0], r[1], r[2]) for r in got] == [
        (None, 1, "n"), *[("A", i + 1, s) for i, s in enumerate(["top", "a", "b", "m0", "m1", "m2", "m3", "m4", "m5", "m6"])]]


ORDERS = "order_id string, customer_id string, order_date date, is_delivered boolean, delivery_days int, delay_days int"


def test_delivery_by_distance(spark):
    """Zip 2 lies one degree (111.2 km) from zip 1; the zip of c3 has no points."""
    orders = spark.createDataFrame(
        [("o1", "c1", d(1, 1), True, 4, 1), ("o2", "c2", d(1, 1), True, 6, 0), ("o3", "c2", d(1, 1), True, 9, 2),
         ("o4", "c1", d(1, 1), False, 50, 50), ("o5", "c3", d(1, 1), True, None, None)], ORDERS)
    customers = spark.createDataFrame([("c1", "1"), ("c2", "2"), ("c3", "3")], "customer_id string, zip_code string")
    items = spark.createDataFrame([(o, "s") for o in ("o1", "o1", "o2", "o3", "o3", "o4", "o5")], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("s", "1")], "seller_id string, zip_code string")
    points = spark.createDataFrame(
        [("1", 0.0, 0.0), ("2", 0.0, 0.5), ("2", 0.0, 1.5)], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    got = rows(analytics.delivery_by_distance(orders, customers, items, sellers, points), "distance_band")
    assert got == [
        (None, 1, None, None, 0.0),
        ("0-100 km", 2, 0.0, 4.0, 1.0),
        ("100-500 km", 3, pytest.approx(111.195, abs=0.001), 8.0, pytest.approx(2 / 3)),
    ]


def test_delivery_by_state_at_purchase(spark):
    """The seller moves from AA to BB on 15 January; s9 has no known state."""
    orders = spark.createDataFrame(
        [("o1", "c", d(1, 14), True, 4, 1), ("o2", "c", d(1, 15), True, 5, 0), ("o3", "c", d(1, 31), True, 8, 3), ("o4", "c", d(1, 31), False, 1, 1)], ORDERS)
    customers = spark.createDataFrame([("c", "ZZ")], "customer_id string, customer_state string")
    items = spark.createDataFrame(
        [("o1", 1, "s"), ("o2", 1, "s"), ("o3", 1, "s"), ("o3", 2, "s9"), ("o4", 1, "s")], "order_id string, order_item_id int, seller_id string")
    dim = spark.createDataFrame([("s", "s_v1", "AA", d(1, 1), d(1, 14), 1), ("s", "s_v2", "BB", d(1, 15), None, 2)], DIM)
    got = rows(analytics.delivery_by_state_at_purchase(orders, customers, items, dim), "seller_state_at_purchase")
    assert got == [
        (None, "ZZ", d(1, 1), 1, 8.0, 1, 100.0),
        ("AA", "ZZ", d(1, 1), 1, 4.0, 1, 100.0),
        ("BB", "ZZ", d(1, 1), 2, 6.5, 1, 50.0),
    ]
