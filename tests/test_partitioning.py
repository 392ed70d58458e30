"""Marts do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from marketlens.jobs.context import Marketplace
from tests.compare import assert_same_frames


@pytest.mark.parametrize("attr", ["facts", "lanes", "seller_scores", "rfm", "ltv", "seller_dim"])
def test_same_rows_under_other_shuffle_partitions(spark, sf_dir, attr):
    base = getattr(Marketplace(spark, sf_dir), attr).collect()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        other = getattr(Marketplace(spark, sf_dir), attr)
        assert_same_frames(other, spark.createDataFrame(base, other.schema))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
