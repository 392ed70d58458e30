"""The daily rebuild: seed, staging, six marts, then the quality assertions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Row, SparkSession

from marketlens.jobs.build import publish_mart
from marketlens.jobs.context import Marketplace, now_utc
from marketlens.jobs.loading import load_seed
from marketlens.plans import marts, quality
from marketlens.sources import ensure_checkpoint_dir, temporary_tables

MART_NAMESPACE = "marts"
REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"

STAGED_VIEWS = {
    "stg_orders": "orders",
    "stg_order_items": "items",
    "stg_order_payments": "payments",
    "stg_order_reviews": "reviews",
    "stg_customers": "customers",
    "stg_sellers": "sellers",
    "stg_products": "products",
    "stg_geolocation": "geolocation",
}


class QualityCheckFailed(RuntimeError):
    """Raised after a refresh whose assertions failed; ``report`` holds every result row."""

    def __init__(self, report: list[Row]):
        failing = [r for r in report if not r["passed"]]
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}" for r in failing)
        super().__init__(f"{len(failing)} assertion(s) failed: {names}")
        self.report = report


@temporary_tables()
def refresh_marts(
    spark: SparkSession,
    root: str,
    as_of=marts.DEFAULT_AS_OF,
    strict: bool = True,
    namespace: str = MART_NAMESPACE,
) -> DataFrame:
    """Rebuild every mart from the raw tables in ``root`` and assert quality.

    Order: load the seed; publish the staged relations as views (not
    stored); write the order facts once and build the other marts from the
    stored copy; replace all six marts with one ``_loaded_at``; then run the
    55 assertions over the staged views, the stored marts and the seed.
    Every table is replaced in full, so a rerun or a restart after a stop
    converges to the same mart rows. In strict mode a failing assertion
    raises :class:`QualityCheckFailed` after the writes, with the report.
    """
    ensure_checkpoint_dir(spark)
    loaded_at = now_utc()
    seed = load_seed(spark, root)
    mp = Marketplace(spark, root, as_of)
    for view, attr in STAGED_VIEWS.items():
        getattr(mp, attr).createOrReplaceTempView(view)

    stored = build_marts(mp, seed, namespace, loaded_at)
    checked = {view: spark.table(view) for view in STAGED_VIEWS}
    checked.update(stored)
    checked["seller_location_history"] = seed
    rows = quality.quality_report(checked).collect()  # 55 rows
    if strict and not all(r["passed"] for r in rows):
        raise QualityCheckFailed(rows)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def build_marts(mp: Marketplace, history: DataFrame, namespace: str, loaded_at: _dt.datetime) -> dict[str, DataFrame]:
    """Replace all six stored marts; the order facts are built once and read back for the others."""
    def publish(df: DataFrame, name: str) -> DataFrame:
        return publish_mart(df, name, namespace, loaded_at)

    facts = publish(mp.facts, "fct_orders")
    return {
        "fct_orders": facts,
        "fct_delivery_performance": publish(
            marts.delivery_performance(facts, mp.items, mp.sellers), "fct_delivery_performance"
        ),
        "fct_seller_performance": publish(
            marts.seller_performance(facts, mp.items, mp.sellers), "fct_seller_performance"
        ),
        "fct_rfm_segments": publish(marts.rfm_segments(facts, mp.as_of), "fct_rfm_segments"),
        "fct_customer_ltv": publish(marts.customer_ltv(facts, mp.as_of), "fct_customer_ltv"),
        "dim_sellers_scd": publish(marts.seller_scd(history), "dim_sellers_scd"),
    }


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh and return the assertion report without raising on failures.

    The shipped tables contain delivered orders without items, which fail two
    mart assertions by design; use :func:`refresh_marts` with ``strict=True``
    to stop a schedule on failures.
    """
    return refresh_marts(spark, root, strict=False)
