"""Comparison of Spark results with rows of an independent engine."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{v:.3e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, other_rows, context: str = "") -> None:
    """Same multiset of rows; doubles equal up to a relative 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    assert len(a) == len(b), f"{context}: {len(a)} rows from Spark, {len(b)} expected; e.g. {a[:3]} / {b[:3]}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{context}: {x} != {y}"
