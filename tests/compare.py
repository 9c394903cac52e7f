"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from parkcast.tables import TABLES, table_path


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _close(xs, ys, si, di) -> bool:
    """Rows equal pairwise, floats within a relative 1e-9 (sums differ in
    the last digit between engines)."""
    if len(xs) != len(ys):
        return False
    for x, y in zip(xs, ys):
        for i, j in zip(si, di):
            u, v = x[i], y[j]
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif _norm(u) != _norm(v):
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert equal multisets of rows (floats to nine significant digits).

    Returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    cols = columns or s_cols
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    a = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    b = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    if a != b and _close(sorted(s_rows, key=lambda r: repr(tuple(_norm(r[i]) for i in si))),
                         sorted(d_rows, key=lambda r: repr(tuple(_norm(r[i]) for i in di))), si, di):
        return sum(a.values())
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"{cols}\nspark-only {sum((a - b).values())}: {only_s}\n"
                             f"duckdb-only {sum((b - a).values())}: {only_d}")
    return sum(a.values())
