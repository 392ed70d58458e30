"""Refresh, raw loads and CSV round trips."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import loading, refresh
from marketlens.sources import ensure_checkpoint_dir, raw_schema, read_table
from marketlens.sources.csv import normalize_headers, read_csv, write_csv
from tests.compare import assert_same_frames


def test_strict_refresh_raises_after_writing(spark, small_dir):
    with pytest.raises(refresh.QualityCheckFailed) as err:
        refresh.refresh_marts(spark, small_dir, strict=True, namespace="strict_marts")
    report = err.value.report
    assert len(report) == 55 and not all(r.passed for r in report)
    # the marts were written before the failure was raised
    facts = read_table(spark, "strict_marts", "fct_orders")
    assert facts.count() > 0
    stamps = facts.select("_loaded_at").distinct().collect()
    lanes = read_table(spark, "strict_marts", "fct_delivery_performance")
    assert stamps == lanes.select("_loaded_at").distinct().collect() and len(stamps) == 1


def test_rerun_gives_same_marts(spark, small_dir):
    refresh.refresh_marts(spark, small_dir, strict=False, namespace="rerun_marts")
    first = {t: read_table(spark, "rerun_marts", t).drop("_loaded_at").collect()
             for t in ("fct_orders", "fct_rfm_segments", "dim_sellers_scd")}
    refresh.refresh_marts(spark, small_dir, strict=False, namespace="rerun_marts")
    for t, rows in first.items():
        again = read_table(spark, "rerun_marts", t).drop("_loaded_at")
        assert_same_frames(again, spark.createDataFrame(rows, again.schema))


def test_load_raw_replaces_instead_of_appending(spark, small_dir):
    report1 = {r.table_name: r for r in loading.load_raw(spark, small_dir, namespace="raw_t").collect()}
    report2 = {r.table_name: r for r in loading.load_raw(spark, small_dir, namespace="raw_t").collect()}
    assert report1 == report2
    assert read_table(spark, "raw_t", "shop_orders").count() == report1["shop_orders"].row_count
    assert report1["shop_orders"].column_count == 8


def test_csv_keeps_quoted_fields_whole(spark):
    # made-up review texts with commas, doubled quotes, line breaks and padding
    rows = [
        ("r1", "o1", 5, 'bom, "ótimo"', "linha 1\nlinha 2", None, None),
        ("r2", "o2", 1, "  espaços  ", "", None, None),
        ("r3", "o3", None, None, 'só "aspas"\r\nfim', None, None),
    ]
    df = spark.createDataFrame(rows, raw_schema("order_reviews"))
    path = tempfile.mkdtemp(prefix="csv-") + "/reviews"
    write_csv(df, path)
    back = read_csv(spark, path, raw_schema("order_reviews"))
    want = df.withColumn("review_comment_message",
                         F.when(F.col("review_comment_message") != "", F.col("review_comment_message")))
    assert back.count() == 3
    assert_same_frames(back, want)


def test_round_trip_report_is_clean(spark, small_dir):
    for r in loading.csv_round_trip_load(spark, small_dir).collect():
        assert r.source_rows == r.loaded_rows and r.mismatched_rows == 0, r


def test_load_raw_from_csv_exports(spark, small_dir):
    from marketlens.sources import RAW_TABLES, read_raw

    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for name in RAW_TABLES:
        write_csv(read_raw(spark, small_dir, name), f"{folder}/{name}")
    report = {r.table_name: r for r in
              loading.load_raw(spark, folder, namespace="raw_csv", fmt="csv").collect()}
    for name in RAW_TABLES:
        source = read_raw(spark, small_dir, name)
        assert report[name].row_count == source.count()
        loaded = read_table(spark, "raw_csv", name)
        assert loaded.columns == source.columns
        strings = [f.name for f in source.schema.fields if f.dataType.simpleString() == "string"]
        want = source.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in strings
                               else F.col(c) for c in source.columns])
        assert_same_frames(loaded, want)


def test_missing_column_raises(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="incomplete-")
    spark.read.parquet(f"{small_dir}/sellers.parquet").drop("seller_state").write.parquet(f"{folder}/sellers.parquet")
    with pytest.raises(ValueError, match="seller_state"):
        loading.load_raw(spark, folder, tables=("sellers",), namespace="incomplete")


def test_headers_are_stored_in_lower_case(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="headers-")
    sellers = spark.read.parquet(f"{small_dir}/sellers.parquet")
    shouted = normalize_headers(sellers, "upper")
    assert shouted.columns == [c.upper() for c in sellers.columns]
    shouted.write.parquet(f"{folder}/sellers.parquet")
    loading.load_raw(spark, folder, tables=("sellers",), namespace="headers")
    assert spark.table("headers.sellers").columns == sellers.columns


def test_loaded_tables_have_names(spark, small_dir):
    loading.load_raw(spark, small_dir, tables=("sellers",), namespace="raw_named")
    assert spark.table("raw_named.sellers").count() == spark.read.parquet(f"{small_dir}/sellers.parquet").count()


def test_refresh_leaves_no_intermediate_tables(spark, small_dir):
    folder = urlparse(ensure_checkpoint_dir(spark)).path + "/materialized"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert refresh.refresh_marts(spark, small_dir, strict=False, namespace="tidy_marts").count() == 55
    assert set(os.listdir(folder)) == before
    assert spark.table("tidy_marts.fct_rfm_segments").count() > 0
