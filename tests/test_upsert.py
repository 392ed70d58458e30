"""Keyed upserts: emptied buckets, changed settings, and stops before the switch."""

from __future__ import annotations

import uuid

import pytest

from marketlens.operators import upsert
from marketlens.sources import warehouse_root


@pytest.fixture
def path(spark):
    return f"{warehouse_root(spark)}/upserts/{uuid.uuid4().hex}"


def rows(spark, path):
    return sorted(tuple(r) for r in upsert.read_upserted(spark, path).collect())


def frame(spark, values):
    return spark.createDataFrame(values, "k string, v int")


def test_last_key_of_a_bucket_can_go(spark, path):
    upsert.upsert_by_key(frame(spark, [("a", 1), ("b", 2)]), path, ["k"], buckets=64)
    upsert.upsert_by_key(frame(spark, []), path, ["k"], delete_keys=frame(spark, [("a", 0)]).select("k"))
    assert rows(spark, path) == [("b", 2)]
    upsert.upsert_by_key(frame(spark, []), path, ["k"], delete_keys=frame(spark, [("b", 0)]).select("k"))
    assert rows(spark, path) == []
    upsert.upsert_by_key(frame(spark, [("b", 3)]), path, ["k"])
    assert rows(spark, path) == [("b", 3)]


def test_bucket_setting_only_counts_for_new_tables(spark, path):
    upsert.upsert_by_key(frame(spark, [(str(i), 0) for i in range(100)]), path, ["k"], buckets=4)
    upsert.upsert_by_key(frame(spark, [(str(i), 1) for i in range(100)]), path, ["k"], buckets=64)
    assert rows(spark, path) == sorted((str(i), 1) for i in range(100))


def test_stop_before_the_switch_changes_nothing(spark, path, monkeypatch):
    upsert.upsert_by_key(frame(spark, [(str(i), 0) for i in range(50)]), path, ["k"], buckets=4)
    before = rows(spark, path)
    update = frame(spark, [(str(i), 1) for i in range(25, 75)])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)  # the manifest is made last
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_by_key(update, path, ["k"])
    assert rows(spark, path) == before
    for _ in range(2):  # replaying an upsert changes nothing more
        upsert.upsert_by_key(update, path, ["k"])
        assert rows(spark, path) == sorted((str(i), int(i >= 25)) for i in range(75))


def test_null_keys_and_several_rows_of_a_key(spark, path):
    upsert.upsert_by_key(frame(spark, [(None, 1), (None, 2), ("a", 1)]), path, ["k"])
    upsert.upsert_by_key(frame(spark, [(None, 3)]), path, ["k"])
    assert [r.v for r in upsert.read_upserted(spark, path).orderBy("v").collect()] == [1, 3]
