"""Intermediate tables of jobs that run side by side in one process."""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

import pytest

from marketlens.jobs import build
from marketlens.sources import ensure_checkpoint_dir, materialize, temporary_tables


@pytest.fixture
def folder(spark):
    return urlparse(ensure_checkpoint_dir(spark)).path + "/materialized"


def test_jobs_in_threads(spark, small_dir, folder):
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    with ThreadPoolExecutor(2) as pool:
        done = [pool.submit(build.build_rfm_segments, spark, small_dir) for _ in range(2)]
        done.append(pool.submit(build.build_customer_ltv, spark, small_dir))
        columns = [job.result().columns for job in done]
    assert columns[0] == columns[1] != columns[2]
    assert spark.table("marts.fct_rfm_segments").count() == build.build_rfm_segments(spark, small_dir).count() > 0
    assert set(os.listdir(folder)) == before


def test_a_job_that_ends_leaves_the_tables_of_others(spark):
    stored, ended = threading.Event(), threading.Event()

    def other() -> int:
        with temporary_tables():
            table = materialize(spark.range(10).toDF("id"))
            stored.set()
            assert ended.wait(60)
            return table.count()

    with ThreadPoolExecutor(1) as pool:
        with temporary_tables():
            kept = pool.submit(other)
            assert stored.wait(60)
            materialize(spark.range(5).toDF("id"))
        ended.set()
        assert kept.result() == 10


def test_inner_blocks_keep_what_the_outer_one_stored(spark, folder):
    with temporary_tables():
        outer = materialize(spark.range(3).toDF("id"))
        with temporary_tables():
            inner = materialize(spark.range(4).toDF("id"))
            assert inner.count() == 4
        assert outer.count() == 3
        left = len(os.listdir(folder))
    assert len(os.listdir(folder)) == left - 1
