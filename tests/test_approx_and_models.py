"""Approximate queries and models meet their stated error bounds, checked by brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import approx, models
from marketlens.jobs.context import Marketplace


@pytest.fixture(scope="module")
def mp(spark, sf_dir):
    return Marketplace(spark, sf_dir)


def test_distinct_customers_within_bounds(spark, sf_dir, mp):
    got = {r.customer_state: r for r in approx.approx_customers_by_state(spark, sf_dir).collect()}
    exact = mp.facts.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("c"), F.count(F.lit(1)).alias("n")
    ).collect()
    for r in exact:
        g = got[r.customer_state]
        assert g.orders == r.n
        assert g.approx_customers <= g.orders
        assert abs(g.approx_customers - r.c) <= (0.05 * r.c if r.c >= 1000 else 50)


def test_delivery_quantiles_within_rank_window(spark, sf_dir, mp):
    got = {r.customer_state: r for r in approx.approx_delivery_quantiles(spark, sf_dir).collect()}
    rows = mp.facts.filter(F.col("is_delivered") & F.col("delivery_days").isNotNull()).select(
        "customer_state", "delivery_days").collect()
    by_state: dict = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].n == n
        for q, v in ((0.5, got[state].p50_delivery_days), (0.9, got[state].p90_delivery_days)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n


def test_approx_rfm_buckets_within_bounds(spark, sf_dir):
    rows = approx.approx_rfm_scores(spark, sf_dir).collect()
    n = len(rows)
    for col, score in (("recency_days", "r_score"), ("frequency", "f_score"),
                       ("monetary", "m_score")):
        counts = Counter(r[col] for r in rows)
        values = sorted(counts)
        below, running = {}, 0
        for v in values:
            below[v] = running
            running += counts[v]
        bucket_of = {}
        for r in rows:
            b = 6 - r[score] if score == "r_score" else r[score]
            assert bucket_of.setdefault(r[col], b) == b  # equal values, equal buckets
            assert below[r[col]] <= (b / 5 + 0.01) * n
            assert below[r[col]] + counts[r[col]] >= ((b - 1) / 5 - 0.01) * n
        ordered = [bucket_of[v] for v in values]
        assert ordered == sorted(ordered)


def test_heavy_hitters_are_the_top_products(spark, sf_dir, mp):
    got = approx.top_products_heavy_hitters(spark, sf_dir).collect()
    exact = Counter(r.product_id for r in mp.items.select("product_id").collect())
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    returned = {r.product_id: r.approx_rows for r in got}
    assert len(returned) <= 20
    for p, c in exact.items():
        if c > c20 + 0.001 * total:
            assert p in returned
    for p, a in returned.items():
        assert exact[p] >= c20 - 0.001 * total
        assert abs(a - exact[p]) <= 0.001 * total


def test_clusters_are_a_kmeans_fixed_point(spark, sf_dir):
    out = models.customer_rfm_clusters(spark, sf_dir).collect()
    from marketlens.plans.models import FEATURES, standardized_rfm_points

    pts = {r.customer_unique_id: [r[c] for c in FEATURES] for r in
           standardized_rfm_points(Marketplace(spark, sf_dir).rfm).collect()}
    members: dict[int, list] = {}
    for r in out:
        members.setdefault(r.cluster, []).append(pts[r.customer_unique_id])
    assert set(members) == set(range(5))
    centers = {k: [sum(p[j] for p in v) / len(v) for j in range(3)] for k, v in members.items()}
    for r in out:
        p = pts[r.customer_unique_id]
        d = {k: math.dist(p, c) for k, c in centers.items()}
        assert abs(d[r.cluster] - r.distance) <= 1e-6
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_late_delivery_model_beats_chance(spark, sf_dir, mp):
    scored = models.late_delivery_model(spark, sf_dir)
    labels = mp.facts.filter(F.col("is_delivered") & F.col("is_late").isNotNull()).groupBy(
        "order_id").agg(F.max(F.col("is_late").cast("int")).alias("y"))
    rows = scored.join(labels, "order_id").collect()
    evaluation = labels.filter(F.substring("order_id", -1, 1).isin("0", "1")).count()
    assert len(rows) == evaluation == scored.count()
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)
    pos = [r.late_probability for r in rows if r.y == 1]
    neg = [r.late_probability for r in rows if r.y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.60
