"""k-means on few points: every centre is the mean of its members, also with fewer points than clusters."""

from __future__ import annotations

import pytest

from marketlens.plans.models import FEATURES, kmeans_fixed_point


@pytest.mark.parametrize("places", [[0.0, 0.1, 5.0, 5.2, 9.0, 9.5, 20.0], [1.0, 1.0, 4.0]])
def test_centres_are_means(spark, places):
    points = spark.createDataFrame(
        [(str(i), x, -x, 0.0) for i, x in enumerate(places)], ["customer_unique_id", *FEATURES])
    members: dict[int, list[tuple[float, float]]] = {}
    for r in kmeans_fixed_point(points, k=4).collect():
        members.setdefault(r.cluster, []).append((places[int(r.customer_unique_id)], r.distance))
    assert sum(map(len, members.values())) == len(places)
    assert len(members) == min(4, len(set(places)))
    for own in members.values():
        mean = sum(x for x, _ in own) / len(own)
        assert all(d == pytest.approx(2**0.5 * abs(x - mean), abs=1e-9) for x, d in own)
