"""Published relations: readable by name, equal to their jobs, and enough for metric queries."""

from __future__ import annotations

import pytest

from marketlens.jobs import metrics, staged, warehouse
from marketlens.jobs.context import PublishedMarts
from marketlens.plans.staging_views import STAGED_VIEWS_SQL
from marketlens.sources import RAW_TABLES
from tests.compare import assert_same_frames

NAMES = {"raw": "shop_raw", "staging": "shop_staging", "mart": "shop_marts"}


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    return warehouse.publish_warehouse(spark, odd_dir, **NAMES)


def test_all_relations_from_a_new_session(spark, published):
    rows = {(r.namespace, r.table_name): r for r in published.collect()}
    assert len(rows) == 24
    assert [r.kind for r in rows.values()].count("view") == len(STAGED_VIEWS_SQL) == 8
    later = spark.newSession()
    for (namespace, name), row in rows.items():
        assert later.table(f"{namespace}.{name.upper()}").count() == row.row_count
    assert {t for n, t in rows if n == "shop_raw"} == set(RAW_TABLES)


@pytest.mark.parametrize("view", list(STAGED_VIEWS_SQL))
def test_views_equal_the_staging_jobs(spark, published, odd_dir, view):
    want = getattr(staged, view.replace("stg_", "stage_"))(spark, odd_dir)
    got = spark.table(f"shop_staging.{view}")
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert_same_frames(got, want)


@pytest.mark.parametrize("job", [metrics.order_metrics, metrics.joined_metrics, metrics.at_risk_customers, metrics.delivery_by_seller_state])
def test_metrics_over_published_marts(spark, published, odd_dir, job):
    marts = PublishedMarts(spark, NAMES["mart"])
    got = job(spark, marts)
    assert_same_frames(got, job(spark, odd_dir))
    assert "order_items" not in got._jdf.queryExecution().toString()  # no mart is built again


def test_views_follow_the_raw_tables(spark, published, small_dir, odd_dir):
    before = spark.table("shop_staging.stg_sellers").count()
    marts = spark.table("shop_marts.fct_orders").count()
    from marketlens.jobs.loading import load_raw

    load_raw(spark, small_dir, tables=("sellers", "shop_orders"), namespace=NAMES["raw"])
    spark.catalog.refreshTable("shop_raw.sellers")
    assert spark.table("shop_staging.stg_sellers").count() == staged.stage_sellers(spark, small_dir).count() != before
    assert spark.table("shop_marts.fct_orders").count() == marts
    again = warehouse.publish_warehouse(spark, odd_dir, **NAMES)
    assert again.where("table_name = 'stg_sellers'").first().row_count == before
