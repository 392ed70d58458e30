"""Staging relations and marts agree with their SQL statement in DuckDB."""

from __future__ import annotations

import pytest

from marketlens.jobs.context import Marketplace
from marketlens.plans import reference_sql as ref
from tests.compare import assert_same_rows

CASES = [
    ("orders", ref.STAGE_ORDERS_SQL),
    ("items", ref.STAGE_ORDER_ITEMS_SQL),
    ("payments", ref.STAGE_ORDER_PAYMENTS_SQL),
    ("reviews", ref.STAGE_ORDER_REVIEWS_SQL),
    ("customers", ref.STAGE_CUSTOMERS_SQL),
    ("sellers", ref.STAGE_SELLERS_SQL),
    ("products", ref.STAGE_PRODUCTS_SQL),
    ("geolocation", ref.STAGE_GEOLOCATION_SQL),
    ("facts", ref.ORDER_FACTS_SQL),
    ("lanes", ref.DELIVERY_PERFORMANCE_SQL),
    ("seller_scores", ref.SELLER_PERFORMANCE_SQL),
    ("rfm", ref.RFM_SEGMENTS_SQL),
    ("ltv", ref.CUSTOMER_LTV_SQL),
    ("seller_dim", ref.SELLER_SCD_SQL),
]


@pytest.mark.parametrize("attr,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck_sf, attr, sql):
    assert_same_rows(getattr(Marketplace(spark, sf_dir), attr), duck_sf, sql)


@pytest.mark.parametrize("attr,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, attr, sql):
    assert_same_rows(getattr(Marketplace(spark, odd_dir), attr), duck_odd, sql)


def test_facts_leave_comments_where_they_are(spark, odd_dir):
    from marketlens.jobs.context import Marketplace

    plan = Marketplace(spark, odd_dir).facts._jdf.queryExecution().optimizedPlan().toString()
    assert "review_score" in plan and "review_comment_message" not in plan.split("Relation")[0]
    assert "AS message" not in plan
