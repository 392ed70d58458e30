"""Marts built from checked rows only, and personal data that goes without changing any figure."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

import pytest

from marketlens.jobs import metrics
from marketlens.jobs.audit import audited_refresh
from marketlens.jobs.context import PublishedMarts
from marketlens.jobs.erasure import erase_inactive_customers
from marketlens.jobs.loading import load_raw
from marketlens.jobs.refresh import QualityCheckFailed
from marketlens.plans import erasure
from marketlens.plans import reference_sql as ref
from marketlens.sources import read_raw
from tests.compare import assert_same_frames, assert_same_rows


def test_rows_set_aside_match_sql(spark, odd_dir, duck_odd):
    found = audited_refresh(spark, odd_dir, namespace="audited", aside="audited_aside")
    assert_same_rows(found, duck_odd, ref.AUDITED_REFRESH_SQL)
    kept = spark.table("audited_aside.shop_orders")
    assert kept.columns == [*read_raw(spark, odd_dir, "shop_orders").columns, "reason"]
    assert kept.count() == found.where("table_name = 'shop_orders'").count()
    facts = spark.table("audited.fct_orders")
    assert facts.count() == facts.select("order_id").distinct().count() > 0


def test_a_later_run_leaves_the_rows_found_before_readable(spark, small_dir):
    found = audited_refresh(spark, small_dir, namespace="twice", aside="twice_aside")
    rows = sorted(map(str, found.collect()))
    audited_refresh(spark, small_dir, namespace="twice", aside="twice_aside")
    assert sorted(map(str, found.collect())) == rows


def test_runs_side_by_side_leave_each_other_alone(spark, small_dir):
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(audited_refresh, spark, small_dir, namespace="beside", aside="beside_aside") for _ in range(2)]
        first, second = (sorted(map(str, run.result().collect())) for run in runs)
    assert first == second


def test_failed_assertions_leave_marts_alone(spark, small_dir, tmp_path):
    audited_refresh(spark, small_dir, namespace="guarded", aside="guarded_aside")
    before = {name: spark.table(f"guarded.{name}").select("_loaded_at").distinct().collect() for name in PublishedMarts.TABLES.values()}
    folder = tmp_path / "tables"
    shutil.copytree(small_dir, folder)
    folder.chmod(0o755)  # the copy of a read-only folder is read-only as well
    # a customer id with two persons, which no row rule catches
    customers = read_raw(spark, small_dir, "customers")
    customers.union(customers.limit(1)).write.parquet(str(tmp_path / "customers"))
    shutil.copytree(tmp_path / "customers", folder / "doubled.parquet")
    (folder / "customers.parquet").rename(folder / "old.parquet")
    (folder / "doubled.parquet").rename(folder / "customers.parquet")
    with pytest.raises(QualityCheckFailed, match="customer_id unique"):
        audited_refresh(spark, str(folder), namespace="guarded", aside="guarded_aside")
    for name, stamp in before.items():
        assert spark.table(f"guarded.{name}").select("_loaded_at").distinct().collect() == stamp


def test_inactive_persons_are_told_by_all_their_purchases(spark):
    day = dt.datetime(2020, 6, 1)
    customers = spark.createDataFrame(
        [("c1", "p"), ("c2", "p"), ("c3", "q"), ("c4", None), ("c5", None), ("c6", "r"), (None, "s")], "customer_id string, customer_unique_id string")
    orders = spark.createDataFrame(
        [("c1", day - dt.timedelta(days=400)), ("c2", day), ("c3", day - dt.timedelta(days=10)), ("c4", day), (None, day)],
        "customer_id string, order_purchase_timestamp timestamp_ntz")
    marked = erasure.mark_inactive(customers, orders, dt.date(2020, 6, 11), 20)
    assert {tuple(r) for r in marked.collect()} == {
        ("c1", "p", False), ("c2", "p", False), ("c3", "q", True), ("c4", None, False), ("c5", None, True), ("c6", "r", True), (None, "s", True)}


def test_erasure_moves_customers_twice_at_most(spark, small_dir):
    customers, orders = (read_raw(spark, small_dir, table) for table in ("customers", "shop_orders"))
    cleaned = erasure.erase_customers(customers, orders, dt.date(2018, 10, 17), 365)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    # to their orders and to their persons; the third are the orders
    assert plan.count("Exchange hashpartitioning") <= 3


def test_erasure_deletes_only_what_it_replaces(spark, small_dir):
    load_raw(spark, small_dir, ("customers", "sellers"), namespace="emptied")
    sellers, customers = (spark.table(f"emptied.{t}").inputFiles()[0] for t in ("sellers", "customers"))
    cleaned = erase_inactive_customers(spark, small_dir, raw="emptied", mart="emptied_marts")
    load_raw(spark, small_dir, ("customers",), namespace="emptied")  # as another job may do before the rows are read
    assert cleaned.where("erased").count() > 0
    assert os.path.exists(urlparse(sellers).path) and not os.path.exists(urlparse(customers).path)


def test_erasure_changes_no_figure(spark, sf_dir):
    cleaned = erase_inactive_customers(spark, sf_dir, raw="cleaned", mart="cleaned_marts")
    old = {r.customer_id: r for r in read_raw(spark, sf_dir, "customers").collect()}
    rows = cleaned.collect()
    assert len(rows) == len(old)
    known = {r.customer_unique_id for r in old.values()}
    renamed: dict[str, set] = {}
    for row in rows:
        before = old[row.customer_id]
        assert row.customer_state == before.customer_state
        if row.erased:
            assert row.customer_zip_code_prefix is None and row.customer_city is None
            assert (row.customer_unique_id is None) == (before.customer_unique_id is None)
            if row.customer_unique_id:
                assert row.customer_unique_id not in known
                renamed.setdefault(before.customer_unique_id, set()).add(row.customer_unique_id)
        else:
            assert tuple(row)[:-1] == tuple(before)
    assert renamed and all(len(new) == 1 for new in renamed.values())
    assert len({r.customer_unique_id for r in rows}) == len(known)

    orders = {r.order_id: r.customer_id for r in read_raw(spark, sf_dir, "shop_orders").collect()}
    gone = {r.customer_id for r in rows if r.erased}
    texts = [r for r in spark.table("cleaned.order_reviews").collect() if orders.get(r.order_id) in gone]
    assert texts and not any(r.review_comment_title or r.review_comment_message for r in texts)
    for job in (metrics.order_metrics, metrics.lane_metrics):
        assert_same_frames(job(spark, PublishedMarts(spark, "cleaned_marts")), job(spark, sf_dir))
