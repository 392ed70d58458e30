"""Multiset comparison of Spark rows with DuckDB rows, floats compared with a tolerance."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import defaultdict


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _split(row):
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v if isinstance(v, float) else None for v in row)
    return exact, floats


def _sort_key(floats):
    return tuple((v is None, 0.0 if v is None else v) for v in floats)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6,
                     drop=("_loaded_at",)):
    """The Spark DataFrame holds the same rows as the DuckDB query, as multisets."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} != {cols}"
    want = [tuple(_norm(v) for v in row) for row in res.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    groups_got, groups_want = defaultdict(list), defaultdict(list)
    for row in got:
        e, f = _split(row)
        groups_got[e].append(f)
    for row in want:
        e, f = _split(row)
        groups_want[e].append(f)
    missing = [k for k in groups_want if len(groups_want[k]) != len(groups_got.get(k, []))]
    assert not missing, f"rows differ, e.g. {missing[:3]}"
    for key, fw in groups_want.items():
        fg = sorted(groups_got[key], key=_sort_key)
        fw = sorted(fw, key=_sort_key)
        for a, b in zip(fg, fw, strict=True):
            assert all(_close(x, y, rel, abs_) for x, y in zip(a, b, strict=True)), (
                f"values differ for {key}: {a} != {b}"
            )


def assert_same_frames(got_df, want_df, rel: float = 1e-9, abs_: float = 1e-6,
                       drop=("_loaded_at",)):
    """Two Spark DataFrames hold the same rows (multisets, floats within tolerance)."""
    cols = [c for c in want_df.columns if c not in drop]
    got = [tuple(_norm(r[c]) for c in cols) for r in got_df.select(*cols).collect()]
    want = [tuple(_norm(r[c]) for c in cols) for r in want_df.select(*cols).collect()]
    _compare(got, want, rel, abs_)


def _compare(got, want, rel, abs_):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    groups_got, groups_want = defaultdict(list), defaultdict(list)
    for row in got:
        e, f = _split(row)
        groups_got[e].append(f)
    for row in want:
        e, f = _split(row)
        groups_want[e].append(f)
    missing = [k for k in groups_want if len(groups_want[k]) != len(groups_got.get(k, []))]
    assert not missing, f"rows differ, e.g. {missing[:3]}"
    for key, fw in groups_want.items():
        fg = sorted(groups_got[key], key=_sort_key)
        fw = sorted(fw, key=_sort_key)
        for a, b in zip(fg, fw, strict=True):
            assert all(_close(x, y, rel, abs_) for x, y in zip(a, b, strict=True)), (
                f"values differ for {key}: {a} != {b}"
            )
