"""Exact whole-table quintiles equal SQL ntile, on both the windowed and the range-split path."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import ntile as nt


def _reference(df, order_cols, n, group_cols=()):
    w = Window.partitionBy(*group_cols).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return df.withColumn("want", F.ntile(n).over(w))


@pytest.mark.parametrize("rows", [0, 1, 3, 7, 10, 1003])
@pytest.mark.parametrize("ranges", [None, 1, 4, 9])
def test_matches_ntile_on_heavy_ties(spark, rows, ranges):
    # made-up values: most rows share one value, the rest a few; some NULLs
    data = [(i, (i % 3 if i % 4 else 0) if i % 17 else None) for i in range(rows)]
    df = spark.createDataFrame(data, "id int, v int")
    got = nt.exact_ntile(df, ["v", "id"], 5, "got", num_ranges=ranges)
    want = _reference(df, ["v", "id"], 5)
    joined = got.join(want, "id").filter(F.col("got") != F.col("want"))
    assert joined.count() == 0
    assert got.count() == rows


def test_seven_rows_ascending(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "v int")
    got = [r.b for r in nt.exact_ntile(df, ["v"], 5, "b").orderBy("v").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]
    assert [6 - b for b in got] == [5, 5, 4, 4, 3, 2, 1]


@pytest.mark.parametrize("ranges", [None, 3])
def test_groups_rank_separately(spark, ranges):
    data = [(g, i, (i * 7) % 5) for g in ("a", "b", None) for i in range(23 if g else 6)]
    df = spark.createDataFrame(data, "g string, id int, v int")
    got = nt.exact_ntiles(df, [("got", ["v", "id"])], 5, group_cols=["g"], num_ranges=ranges)
    want = _reference(df, ["v", "id"], 5, ["g"])
    cond = [got["id"] == want["id"], got["g"].eqNullSafe(want["g"])]
    bad = got.join(want, cond).filter(got["got"] != want["want"])
    assert bad.count() == 0


def test_few_rows_move(spark, monkeypatch):
    """Ranking shuffles the rows around the cuts, found by a sample that is smaller than the table."""
    monkeypatch.setattr(nt, "SAMPLED", 2_000)
    df = spark.range(40_000).select("id", F.pmod(F.xxhash64("id"), F.lit(7)).alias("v"))
    ranked = []
    monkeypatch.setattr(nt, "materialize", lambda df, name: ranked.append((name, df)) or df.cache())
    got = nt.exact_ntile(df, ["v", "id"], 5, "got")
    assert got.join(_reference(df, ["v", "id"], 5), "id").where("got <> want").count() == 0
    plan = dict(ranked)["cuts"]._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
