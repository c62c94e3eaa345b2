"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(spark_df, columns=None):
    cols = columns or spark_df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9,
                     columns=None) -> int:
    """Spark rows equal the DuckDB rows as multisets, floats to a tolerance."""
    cols = columns or spark_df.columns
    got = sorted(rows_of(spark_df, cols), key=_sort_key)
    rel_ = con.sql(sql)
    names = rel_.columns
    assert [c.lower() for c in names] == [c.lower() for c in spark_df.columns], (names, spark_df.columns)
    idx = [names.index(c) for c in cols]
    want = sorted([tuple(_norm(r[i]) for i in idx) for r in rel_.fetchall()], key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} reference rows"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_tol), f"\n spark: {g}\n   ref: {w}"
    return len(got)
