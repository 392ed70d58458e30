"""Stored tables that are replaced while others still read them."""

from __future__ import annotations

import pytest

from marketlens.sources import read_table, write_table


def test_replacing_a_table_leaves_its_readers_alone(spark):
    first = write_table(spark.range(10).toDF("id"), "side_by_side", "numbers")
    second = write_table(spark.range(3).toDF("other"), "side_by_side", "numbers")
    assert first.count() == 10 and second.columns == ["other"]
    assert spark.table("side_by_side.numbers").count() == read_table(spark, "side_by_side", "numbers").count() == 3


def test_a_missing_table_is_named(spark):
    with pytest.raises(FileNotFoundError, match="side_by_side.nothing"):
        read_table(spark, "side_by_side", "nothing")
