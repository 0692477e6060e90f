"""Comparing a Spark result with reference rows as an unordered multiset, floats with a tolerance."""

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, rel=1e-9, abs_=1e-9, columns=None):
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"{columns}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"{columns}: row width {len(x)} vs {len(y)}"
        assert all(_close(p, q, rel, abs_) for p, q in zip(x, y)), f"{columns}: {x} != {y}"


def assert_matches_sql(df, con, sql, rel=1e-9, abs_=1e-9):
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows(df.collect(), expected, rel, abs_, columns=df.columns)
