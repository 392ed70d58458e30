"""A hand-worked marketplace, small enough to check every mart by hand.

All rows are made up for the test: four orders of three persons, two sellers,
five order lines and four reviews, scored as of 2020-04-10.
"""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators.checks import check_accepted_values, check_unique
from marketlens.plans import analytics, marts, metrics, quality, staging
from marketlens.sources import raw_schema

AS_OF = dt.date(2020, 4, 10)


def ts(m, d, h=0):
    return dt.datetime(2020, m, d, h)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


@pytest.fixture(scope="module")
def shop(spark):
    orders = frame(spark, "shop_orders", [
        ("o1", "c1", "delivered", ts(1, 1, 23), None, None, ts(1, 11, 1), ts(1, 9)),
        ("o2", "c2", "delivered", ts(1, 31, 8), None, None, ts(2, 4, 18), ts(2, 4)),
        ("o3", "c3", "canceled", ts(2, 1), None, None, ts(2, 21), ts(2, 11)),
        ("o4", "c4", "delivered", ts(4, 10), None, None, None, ts(4, 20)),
    ])
    customers = frame(spark, "customers", [
        ("c1", "u1", "01037", "vila", "AA"), ("c2", "u1", "01037", "vila", "AA"),
        ("c3", "u2", "01037", "vila", "AA"), ("c4", "u3", "01037", "vila", "AA"),
    ])
    items = frame(spark, "order_items", [
        ("o1", 1, "p1", "s1", ts(1, 2), 10.0, 1.0), ("o1", 2, "p1", "s1", ts(1, 2), 10.0, 1.0),
        ("o1", 3, "p2", "s2", ts(1, 2), 30.0, 3.0), ("o2", 1, "p2", "s1", ts(2, 1), 40.0, 5.0),
        ("o3", 1, "p3", "s2", ts(2, 2), 20.0, 2.0),
    ])
    reviews = frame(spark, "order_reviews", [
        ("r1", "o1", 5, None, None, ts(1, 11), ts(1, 12)),
        ("r2", "o1", 2, None, None, ts(1, 11), ts(1, 13)),
        ("r3", "o1", 4, None, None, ts(1, 11), None),
        ("r4", "o2", 5, None, None, ts(2, 4), ts(2, 5)),
    ])
    payments = frame(spark, "order_payments", [])
    sellers = frame(spark, "sellers", [("s1", "1", "x", "BB"), ("s2", "2", "y", "CC")])
    s = {
        "orders": staging.stage_orders(orders),
        "items": staging.stage_order_items(items),
        "payments": staging.stage_order_payments(payments),
        "reviews": staging.stage_order_reviews(reviews),
        "customers": staging.stage_customers(customers),
        "sellers": staging.stage_sellers(sellers),
    }
    s["facts"] = marts.order_facts(s["orders"], s["items"], s["payments"], s["reviews"],
                                   s["customers"])
    s["lanes"] = marts.delivery_performance(s["facts"], s["items"], s["sellers"])
    s["rfm"] = marts.rfm_segments(s["facts"], AS_OF)
    s["ltv"] = marts.customer_ltv(s["facts"], AS_OF)
    return s


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_order_facts(shop):
    f = by(shop["facts"], "order_id")
    got = {k: (r.item_count, r.gross_revenue, r.delivery_days, r.delay_days, r.is_late,
               r.review_score) for k, r in f.items()}
    assert got == {
        "o1": (3, 55.0, 10, 2, True, 2),
        "o2": (1, 45.0, 4, 0, False, 5),
        "o3": (1, 22.0, 20, 10, True, None),
        "o4": (None, None, None, None, None, None),
    }


def test_delivery_performance(shop):
    rows = {(r.seller_id, r.year_month.month): r for r in shop["lanes"].collect()}
    got = {k: (r.orders_delivered, r.avg_delivery_days, r.avg_delay_days, r.late_orders,
               r.late_rate_pct, r.avg_review_score) for k, r in rows.items()}
    assert got == {
        ("s1", 1): (3, 8.0, 1.3, 2, 66.7, 3.0),
        ("s2", 1): (1, 10.0, 2.0, 1, 100.0, 2.0),
        (None, 4): (1, None, None, 0, 0.0, None),
    }


def test_seller_performance(shop):
    got = {r.seller_id: (r.total_orders, r.total_revenue, r.delivered_orders, r.canceled_orders,
                         r.late_orders, r.late_rate_pct, r.avg_delivery_days)
           for r in marts.seller_performance(shop["facts"], shop["items"],
                                             shop["sellers"]).collect()}
    assert got == {"s1": (2, 60.0, 3, 0, 2, 66.7, 8.0), "s2": (2, 50.0, 1, 1, 2, 200.0, 10.0)}


def test_rfm(shop):
    rows = shop["rfm"].collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.customer_unique_id, r.recency_days, r.frequency, r.monetary) == ("u1", 70, 2, 100.0)
    assert (r.r_score, r.f_score, r.m_score, r.rfm_score, r.segment) == (
        5, 1, 1, 2.33, "Recent Customers")


def test_ltv(shop):
    got = by(shop["ltv"], "customer_unique_id")
    u1, u3 = got["u1"], got["u3"]
    assert (u1.total_orders, u1.total_revenue, u1.customer_age_days, u1.avg_days_between_orders,
            u1.avg_review_score, u1.projected_annual_ltv, u1.customer_tier) == (
        2, 100.0, 100, 30.0, 3.5, 365.0, "Occasional")
    assert (u3.total_orders, u3.customer_age_days, u3.total_revenue, u3.avg_days_between_orders,
            u3.projected_annual_ltv, u3.customer_tier) == (1, 0, None, None, None, "One-Time")


def test_joined_measures_do_not_double_count(shop):
    out = metrics.explore(
        shop["facts"], shop["rfm"], shop["lanes"], [],
        ["orders.count_orders", "orders.total_gross_revenue", "rfm.total_lifetime_revenue",
         "lanes.total_orders_delivered"],
    ).collect()
    assert len(out) == 1
    assert tuple(out[0]) == (4, 122.0, 100.0, 5)


def test_joined_measures_with_lane_dimension(shop):
    # grouping by a lane field repeats orders per lane; each order still counts once per group
    out = metrics.explore(
        shop["facts"], shop["rfm"], shop["lanes"], ["lanes.seller_state"],
        ["orders.count_orders", "lanes.count_lanes"],
    )
    got = {r[0]: (r[1], r[2]) for r in out.collect()}
    assert got == {"BB": (2, 1), "CC": (2, 1), None: (2, 1)}


def test_filters_match_the_groups_shown(shop):
    # o4 has no delivery date, so whether it was late is unknown and shows as No
    measures = ["orders.count_orders", "orders.total_gross_revenue", "orders.avg_delivery_days"]
    tables = shop["facts"], shop["rfm"], shop["lanes"]
    groups = {r[0]: tuple(r)[1:] for r in metrics.explore(*tables, ["orders.is_late"], measures).collect()}
    assert groups == {"Yes": (2, 77.0, 10.0), "No": (2, 45.0, 4.0)}
    for shown, value in (("Yes", True), ("No", False), ("No", "No")):
        for where in [("orders.is_late", "=", value)], [("orders.is_late", "in", [value])]:
            assert tuple(metrics.explore(*tables, [], measures, where).first()) == groups[shown]


def test_orders_are_summed_before_they_meet_lanes(shop):
    out = metrics.explore(
        shop["facts"], shop["rfm"], shop["lanes"], ["lanes.seller_id"],
        ["orders.count_orders", "orders.avg_order_value", "orders.late_rate"],
        [("lanes.orders_delivered", ">=", 1), ("orders.is_canceled", "=", False)])
    # January's two orders reach both of its lanes; April's lane has no seller
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == {"s1": (2, 50.0, 0.5), "s2": (2, 50.0, 0.5), None: (1, None, 0.0)}
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [k for k, line in enumerate(plan) if " Join " in f" {line}" and "_lk_customer_state" in line]
    assert joins
    for k in joins:  # what comes from the orders has been grouped
        below = next(line for line in plan[k + 1 :] if "Project" not in line and "Filter" not in line)
        assert "Aggregate" in below


def test_report_flags_the_two_known_failures(spark, shop):
    empty = {
        "stg_products": spark.createDataFrame([], "product_id string, category string"),
        "stg_geolocation": spark.createDataFrame([], "zip_code string"),
        "seller_location_history": frame(spark, "seller_location_history", []),
    }
    rels = {
        "stg_orders": shop["orders"], "stg_order_items": shop["items"],
        "stg_order_payments": shop["payments"], "stg_order_reviews": shop["reviews"],
        "stg_customers": shop["customers"], "stg_sellers": shop["sellers"],
        "fct_orders": shop["facts"], "fct_delivery_performance": shop["lanes"],
        "fct_seller_performance": marts.seller_performance(shop["facts"], shop["items"],
                                                           shop["sellers"]),
        "fct_rfm_segments": shop["rfm"], "fct_customer_ltv": shop["ltv"],
        "dim_sellers_scd": marts.seller_scd(empty["seller_location_history"]), **empty,
    }
    rows = quality.quality_report(rels).collect()
    assert len(rows) == 55
    failing = {(r.table_name, r.column_name, r.check_name) for r in rows if not r.passed}
    assert failing == {("fct_delivery_performance", "seller_id", "not_null"),
                       ("fct_customer_ltv", "total_revenue", "not_null")}


# ------------------------------------------------------ single operators


def test_primary_payment_rules(spark):
    rows = [
        ("a", 1, "voucher", 1, 30.0), ("a", 2, "voucher", 1, 30.0), ("a", 3, "credit_card", 4, 40.0),
        ("b", 1, "not_defined", 1, 50.0), ("b", 2, "voucher", 1, 10.0),
        ("c", 1, "boleto", 1, 20.0), ("c", 2, "voucher", 1, 20.0),
    ]
    got = by(staging.stage_order_payments(frame(spark, "order_payments", rows)), "order_id")
    assert (got["a"].total_payment_value, got["a"].primary_payment_type,
            got["a"].payment_row_count) == (100.0, "credit_card", 3)
    assert got["b"].primary_payment_type is None
    assert got["c"].primary_payment_type == "boleto"


def test_latest_review_skips_null_scores(spark):
    rows = [("r1", "o", None, None, None, ts(1, 2), ts(1, 3)),
            ("r2", "o", 3, " ok ", "  ", ts(1, 1), ts(1, 2))]
    r = staging.stage_order_reviews(frame(spark, "order_reviews", rows)).collect()[0]
    assert (r.review_score, r.is_positive, r.is_negative) == (3, False, False)
    assert (r.review_comment_title, r.review_comment_message) == ("ok", None)


def test_customer_cleanup(spark):
    rows = [("c", "u", "01037", "VILA-nova do sul", "aa")]
    r = staging.stage_customers(frame(spark, "customers", rows)).collect()[0]
    assert (r.customer_city, r.customer_state, r.zip_code) == ("Vila-Nova Do Sul", "AA", "01037")


def test_products_category_fallbacks(spark):
    products = frame(spark, "products", [
        ("p1", "cama", None, None, None, None, None, None, None),
        ("p2", "mesa", 1.0, 2.0, 3.0, None, None, None, None),
        ("p3", None, None, None, None, None, None, None, None),
    ])
    names = frame(spark, "category_translation", [("cama", "bed")])
    got = {r.product_id: r.category for r in staging.stage_products(products, names).collect()}
    assert got == {"p1": "bed", "p2": "mesa", "p3": "uncategorized"}


def test_geolocation_keeps_raw_state_groups(spark):
    rows = [("01000", 1.0, 2.0, "vila", "aa"), ("01000", 3.0, 4.0, "vila", "AA")]
    got = staging.stage_geolocation(frame(spark, "geolocation", rows)).collect()
    assert sorted(r.state for r in got) == ["AA", "AA"]


def test_seller_versions(spark):
    rows = [("s1", "a", "x", dt.date(2020, 3, 1)), ("s1", "b", "y", dt.date(2020, 1, 1))]
    got = by(marts.seller_scd(frame(spark, "seller_location_history", rows)),
             "seller_version_key")
    assert got["s1_v1"].valid_to == dt.date(2020, 2, 29) and not got["s1_v1"].is_current
    assert got["s1_v2"].valid_to is None and got["s1_v2"].is_current


def test_tiers(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 7, 8)], "n long")
    got = [r.t for r in df.select(marts.tier_of(df.n).alias("t")).orderBy(df.n).collect()]
    assert got == ["One-Time", "Occasional", "Occasional", "Regular", "Regular", "VIP"]


def test_rate_rounding_is_exact(spark):
    from marketlens.functions import rounded_ratio

    df = spark.createDataFrame([(23, 80), (-1, 20), (1, 8)], "n long, d long")
    got = [r.x for r in df.select(rounded_ratio(df.n * 100, df.d, 1).alias("x")).collect()]
    assert got == [28.8, -5.0, 12.5]


def test_checks_find_bad_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert [r.v for r in check_unique(df, "v").collect()] == ["a"]
    scores = spark.createDataFrame([(0,), (3,), (6,), (None,)], "s int")
    assert sorted(r.s for r in check_accepted_values(scores, "s", range(1, 6)).collect()) == [0, 6]


def test_segment_rule_never_reaches_cant_lose_them(spark):
    grid = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    labels = {x.s for x in grid.select(marts.segment_of(grid.r, grid.f).alias("s")).collect()}
    assert "Cant Lose Them" not in labels


def test_seller_state_moves(spark):
    """One seller moves twice; the version of 1 March that is corrected on the same day does not count."""
    d = dt.date
    dim = spark.createDataFrame(
        [("s", "A", d(2018, 1, 1), 1), ("s", "X", d(2018, 3, 1), 2), ("s", "B", d(2018, 3, 1), 3), ("s", "B", d(2018, 4, 1), 4),
         ("s", "A", d(2018, 6, 1), 5), ("still", "A", d(2018, 1, 1), 1)],
        "seller_id string, seller_state string, valid_from date, version_number int")
    orders = spark.createDataFrame(
        [("early", d(2017, 12, 1), True, 9, 9), ("o1", d(2018, 2, 1), True, 4, 1), ("o2", d(2018, 2, 28), True, 5, 0),
         ("o3", d(2018, 3, 1), True, None, None), ("o4", d(2018, 5, 1), False, 3, 3)],
        "order_id string, order_date date, is_delivered boolean, delivery_days int, delay_days int")
    items = spark.createDataFrame([(o, "s") for o in ("early", "o1", "o2", "o2", "o3", "o4")], "order_id string, seller_id string")
    got = [tuple(r) for r in analytics.seller_state_moves(dim, orders, items).orderBy("moved_on").collect()]
    assert got == [
        ("s", d(2018, 3, 1), "A", "B", 3, 4.7, 33.3, 1, None, 0.0),
        ("s", d(2018, 6, 1), "B", "A", 1, None, 0.0, 0, None, None),
    ]
