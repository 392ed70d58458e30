"""Every query with an exact answer agrees with its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from marketlens.jobs import analytics, build, loading, metrics, quality, refresh, staged
from marketlens.plans import reference_sql as ref
from marketlens.streaming import jobs as streams
from tests.compare import assert_same_rows

CASES = {
    "stage_orders": (staged.stage_orders, ref.STAGE_ORDERS_SQL),
    "build_order_facts": (build.build_order_facts, ref.ORDER_FACTS_SQL),
    "build_delivery_performance": (build.build_delivery_performance, ref.DELIVERY_PERFORMANCE_SQL),
    "build_seller_performance": (build.build_seller_performance, ref.SELLER_PERFORMANCE_SQL),
    "build_rfm_segments": (build.build_rfm_segments, ref.RFM_SEGMENTS_SQL),
    "build_customer_ltv": (build.build_customer_ltv, ref.CUSTOMER_LTV_SQL),
    "build_seller_scd": (build.build_seller_scd, ref.SELLER_SCD_SQL),
    "order_metrics": (metrics.order_metrics, ref.ORDER_METRICS_SQL),
    "customer_metrics": (metrics.customer_metrics, ref.CUSTOMER_METRICS_SQL),
    "lane_metrics": (metrics.lane_metrics, ref.LANE_METRICS_SQL),
    "joined_metrics": (metrics.joined_metrics, ref.JOINED_METRICS_SQL),
    "revenue_by_segment": (metrics.revenue_by_segment, ref.REVENUE_BY_SEGMENT_SQL),
    "late_rate_by_month": (metrics.late_rate_by_month, ref.LATE_RATE_BY_MONTH_SQL),
    "delivery_by_seller_state": (metrics.delivery_by_seller_state, ref.DELIVERY_BY_SELLER_STATE_SQL),
    "at_risk_customers": (metrics.at_risk_customers, ref.AT_RISK_CUSTOMERS_SQL),
    "drill_down_orders": (metrics.drill_down_orders, ref.DRILL_DOWN_ORDERS_SQL),
    "drill_down_customers": (metrics.drill_down_customers, ref.DRILL_DOWN_CUSTOMERS_SQL),
    "drill_down_lanes": (metrics.drill_down_lanes, ref.DRILL_DOWN_LANES_SQL),
    "order_time_grains": (metrics.order_time_grains, ref.ORDER_TIME_GRAINS_SQL),
    "formatted_order_metrics": (metrics.formatted_order_metrics, ref.FORMATTED_ORDER_METRICS_SQL),
    "segment_health_summary": (metrics.segment_health_summary, ref.SEGMENT_HEALTH_SUMMARY_SQL),
    "segments_by_score": (metrics.segments_by_score, ref.SEGMENTS_BY_SCORE_SQL),
    "order_flags_yes_no": (metrics.order_flags_yes_no, ref.ORDER_FLAGS_YES_NO_SQL),
    "estimated_month_metrics": (metrics.estimated_month_metrics, ref.ESTIMATED_MONTH_METRICS_SQL),
    "quality_report": (quality.quality_report, ref.QUALITY_REPORT_SQL),
    "orders_missing_customer": (quality.orders_missing_customer, ref.ORDERS_MISSING_CUSTOMER_SQL),
    "repeated_order_ids": (quality.repeated_order_ids, ref.REPEATED_ORDER_IDS_SQL),
    "invalid_review_scores": (quality.invalid_review_scores, ref.INVALID_REVIEW_SCORES_SQL),
    "referential_integrity_report": (
        quality.referential_integrity_report, ref.REFERENTIAL_INTEGRITY_REPORT_SQL),
    "duplicate_raw_rows": (quality.duplicate_raw_rows, ref.DUPLICATE_RAW_ROWS_SQL),
    "seller_version_at_purchase": (
        analytics.seller_version_at_purchase, ref.SELLER_VERSION_AT_PURCHASE_SQL),
    "seller_relocations": (analytics.seller_relocations, ref.SELLER_RELOCATIONS_SQL),
    "seller_state_moves_impact": (analytics.seller_state_moves_impact, ref.SELLER_STATE_MOVES_SQL),
    "monthly_cohort_retention": (analytics.monthly_cohort_retention, ref.MONTHLY_COHORT_RETENTION_SQL),
    "rfm_segment_migration": (analytics.rfm_segment_migration, ref.RFM_SEGMENT_MIGRATION_SQL),
    "rfm_monthly_snapshots": (analytics.rfm_monthly_snapshots, ref.RFM_MONTHLY_SNAPSHOTS_SQL),
    "customer_tier_summary": (analytics.customer_tier_summary, ref.CUSTOMER_TIER_SUMMARY_SQL),
    "top_sellers_by_state": (analytics.top_sellers_by_state, ref.TOP_SELLERS_BY_STATE_SQL),
    "geolocation_zip_conflicts": (
        analytics.geolocation_zip_conflicts, ref.GEOLOCATION_ZIP_CONFLICTS_SQL),
    "delivered_without_items": (analytics.delivered_without_items, ref.DELIVERED_WITHOUT_ITEMS_SQL),
    "category_performance": (analytics.category_performance, ref.CATEGORY_PERFORMANCE_SQL),
    "category_monthly_revenue": (analytics.category_monthly_revenue, ref.CATEGORY_MONTHLY_REVENUE_SQL),
    "seller_monthly_revenue": (analytics.seller_monthly_revenue, ref.SELLER_MONTHLY_REVENUE_SQL),
    "customer_state_summary": (analytics.customer_state_summary, ref.CUSTOMER_STATE_SUMMARY_SQL),
    "payment_mix": (analytics.payment_mix, ref.PAYMENT_MIX_SQL),
    "payment_installments_distribution": (
        analytics.payment_installments_distribution, ref.PAYMENT_INSTALLMENTS_DISTRIBUTION_SQL),
    "order_payment_reconciliation": (
        analytics.order_payment_reconciliation, ref.ORDER_PAYMENT_RECONCILIATION_SQL),
    "order_lifecycle_durations": (
        analytics.order_lifecycle_durations, ref.ORDER_LIFECYCLE_DURATIONS_SQL),
    "review_response_times": (analytics.review_response_times, ref.REVIEW_RESPONSE_TIMES_SQL),
    "lane_distance_delivery": (analytics.lane_distance_delivery, ref.LANE_DISTANCE_DELIVERY_SQL),
    "lane_history_by_state_at_purchase": (
        analytics.lane_history_by_state_at_purchase, ref.LANE_HISTORY_BY_STATE_AT_PURCHASE_SQL),
    "category_affinity": (analytics.category_affinity, ref.CATEGORY_AFFINITY_SQL),
    "seller_dispatch_punctuality": (analytics.seller_dispatch_punctuality, ref.SELLER_DISPATCH_PUNCTUALITY_SQL),
    "ltv_projection_backtest": (analytics.ltv_projection_backtest, ref.LTV_PROJECTION_BACKTEST_SQL),
    "seller_payment_split": (analytics.seller_payment_split, ref.SELLER_PAYMENT_SPLIT_SQL),
    "canonical_city_names": (analytics.canonical_city_names, ref.CANONICAL_CITY_NAMES_SQL),
    "load_raw_tables": (loading.load_raw_tables, ref.LOAD_RAW_TABLES_SQL),
    "load_seller_history_seed": (loading.load_seller_history_seed, ref.LOAD_SELLER_HISTORY_SEED_SQL),
    "csv_round_trip_load": (loading.csv_round_trip_load, ref.CSV_ROUND_TRIP_LOAD_SQL),
    "daily_refresh": (refresh.daily_refresh, ref.DAILY_REFRESH_SQL),
    "stream_raw_orders_ingest": (streams.stream_raw_orders_ingest, ref.STREAM_RAW_ORDERS_INGEST_SQL),
    "stream_latest_review": (streams.stream_latest_review, ref.STREAM_LATEST_REVIEW_SQL),
    "stream_payment_totals": (streams.stream_payment_totals, ref.STREAM_PAYMENT_TOTALS_SQL),
    "stream_late_rate_by_month": (
        streams.stream_late_rate_by_month, ref.STREAM_LATE_RATE_BY_MONTH_SQL),
    "stream_hourly_orders_by_state": (
        streams.stream_hourly_orders_by_state, ref.STREAM_HOURLY_ORDERS_BY_STATE_SQL),
    "stream_delivery_performance": (
        streams.stream_delivery_performance, ref.STREAM_DELIVERY_PERFORMANCE_SQL),
    "stream_seller_scd": (streams.stream_seller_scd, ref.STREAM_SELLER_SCD_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_sql(spark, sf_dir, duck_sf, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), duck_sf, sql)


ODD = ["build_order_facts", "build_delivery_performance", "build_seller_performance",
       "build_rfm_segments", "build_customer_ltv", "joined_metrics", "delivery_by_seller_state",
       "quality_report", "referential_integrity_report", "duplicate_raw_rows",
       "seller_version_at_purchase", "payment_mix", "order_payment_reconciliation",
       "category_affinity", "seller_dispatch_punctuality", "ltv_projection_backtest",
       "seller_payment_split", "canonical_city_names",
       "seller_state_moves_impact", "lane_distance_delivery", "lane_history_by_state_at_purchase"]


@pytest.mark.parametrize("name", ODD)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
