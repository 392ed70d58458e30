"""Physical plans stay on the JVM, never pair every row with every row, and prune columns."""

from __future__ import annotations

import pytest

from marketlens.jobs import analytics, approx, metrics, quality, staged
from marketlens.jobs.context import Marketplace
from marketlens.plans import metrics as m

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    staged.stage_orders, staged.stage_order_payments, staged.stage_order_reviews,
    staged.stage_customers, staged.stage_products, staged.stage_geolocation,
    metrics.order_metrics, metrics.customer_metrics, metrics.lane_metrics, metrics.joined_metrics,
    metrics.revenue_by_segment, metrics.delivery_by_seller_state, metrics.order_time_grains,
    quality.quality_report, quality.referential_integrity_report, quality.duplicate_raw_rows,
    analytics.seller_version_at_purchase, analytics.monthly_cohort_retention,
    analytics.rfm_monthly_snapshots, analytics.category_performance,
    analytics.seller_monthly_revenue, analytics.top_sellers_by_state, approx.approx_rfm_scores,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_products_or_python(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plan contains {word}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = executed_plan(metrics.late_rate_by_month(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "shop_orders" in line]
    assert scans, plan
    for line in scans:
        assert "order_approved_at" not in line and "order_delivered_carrier_date" not in line


def test_filters_reach_the_scan(spark, small_dir):
    plan = executed_plan(staged.stage_order_items(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id), IsNotNull(seller_id)]" in plan


def test_adding_a_measure_never_changes_another(spark, sf_dir):
    mp = Marketplace(spark, sf_dir, reuse_facts=True)
    dims = ["orders.customer_state", "rfm.segment"]
    alone = m.explore(mp.facts, mp.rfm, mp.lanes, dims, ["orders.total_gross_revenue"])
    both = m.explore(mp.facts, mp.rfm, mp.lanes, dims,
                     ["orders.total_gross_revenue", "lanes.total_orders_delivered",
                      "rfm.count_customers"])
    key = ["orders__customer_state", "rfm__segment"]
    a = {tuple(r[k] for k in key): r.orders__total_gross_revenue for r in alone.collect()}
    b = {tuple(r[k] for k in key): r.orders__total_gross_revenue for r in both.collect()}
    assert a == b


def test_explore_filter_on_lane_field(spark, sf_dir):
    mp = Marketplace(spark, sf_dir, reuse_facts=True)
    out = m.explore(mp.facts, mp.rfm, mp.lanes, ["lanes.seller_state"], ["lanes.count_lanes"],
                    where=[("lanes.seller_state", "=", "KA")]).collect()
    assert [r.lanes__seller_state for r in out] == ["KA"]
    lanes_ka = mp.lanes.filter("seller_state = 'KA'")
    reached = mp.facts.selectExpr("customer_state", "trunc(order_date, 'month') AS m").distinct()
    want = lanes_ka.join(reached, (lanes_ka.customer_state == reached.customer_state)
                         & (lanes_ka.year_month == reached.m), "left_semi").count()
    assert out[0].lanes__count_lanes == want
