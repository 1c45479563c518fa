"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[dict]]:
    table = duckdb_connection(folder).sql(sql).arrow()
    if not hasattr(table, "to_pylist"):
        table = table.read_all()
    return list(table.column_names), table.to_pylist()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        if not (isinstance(a, list) and isinstance(b, list)) or len(a) != len(b):
            return False
        return all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[dict]]:
    table = df.toArrow()
    return list(table.column_names), table.to_pylist()


def assert_same(spark_df, folder: str, sql: str, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9,
                tolerances: dict | None = None, max_bad: int = 0) -> int:
    """Assert that the Spark DataFrame and the DuckDB query give the same rows.

    Rows are matched on `key`; floats compare with a tolerance, NULL only
    equals NULL and NaN only NaN. Returns the row count.
    """
    gcols, got = spark_rows(spark_df)
    wcols, want = duckdb_rows(folder, sql)
    assert gcols == wcols, (gcols, wcols)
    assert len(got) == len(want), (len(got), len(want))

    def keyed(rows):
        out = {}
        for r in rows:
            r = {c: _norm(v) for c, v in r.items()}
            k = tuple(str(r[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    g, w = keyed(got), keyed(want)
    assert set(g) == set(w), sorted(set(g) ^ set(w))[:5]
    tolerances = tolerances or {}
    bad = []
    for k in g:
        for c in gcols:
            r, a = tolerances.get(c, (rel, abs_tol))
            if not _close(g[k][c], w[k][c], r, a):
                bad.append((k, c, g[k][c], w[k][c]))
    assert len(bad) <= max_bad, (len(bad), bad[:5])
    return len(g)
