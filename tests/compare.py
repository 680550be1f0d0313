"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("heart_exams", "intake_lines", "scoring_requests", "prediction_log", "sites", "code_domains")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "as_tuple") and hasattr(v, "quantize"):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("val", v)


def _key(v):
    kind = v[0]
    if kind == "num":
        return (kind, round(v[1], 4))
    if kind == "list":
        return (kind, tuple(_key(x) for x in v[1]))
    return (kind, str(v[1:]))


def _close(a, b, rel=1e-6, abs_tol=1e-7) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-6, abs_tol: float = 1e-7) -> None:
    """The Spark rows equal the DuckDB rows as multisets, columns matched by name."""
    cols, duck_rows = duck(folder, sql)
    spark_cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=lambda r: tuple(map(_key, r)))
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: tuple(map(_key, r)))
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
