"""Compare a Spark result with a plain-SQL statement of it, run by DuckDB over
the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "sellout", "sellout_log", "volume", "region_master", "promotion", "promotion_plan",
    "measures", "demand", "scores", "forecast", "parameters",
)


def run_sql(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables under ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v, digits: int = 6):
    """A comparable, hashable form of one value: nulls, NaN, numbers rounded
    to ``digits`` significant places, timestamps as UTC microseconds."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if f == 0 or math.isinf(f):
            return ("num", f)
        return ("num", float(f"{f:.{digits}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(norm(x, digits) for x in v))
    if hasattr(v, "toArray"):
        return norm(list(v.toArray()), digits)
    return ("str", str(v))


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "num" and b[0] == "num":
            return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-12)
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def assert_same_rows(df: DataFrame, sql: str, base: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """``df`` and ``sql`` give the same columns and the same rows (as a
    multiset, or in order with ``ordered``), numbers within ``rel``."""
    names, rows = run_sql(sql, base)
    assert list(df.columns) == names, (df.columns, names)
    got = [tuple(norm(v, 17) for v in r) for r in df.collect()]
    want = [tuple(norm(v, 17) for v in r) for r in rows]
    if not ordered:
        # Sort on values rounded to 4 significant digits, then on the values
        # themselves, so rows that differ only by float noise line up.
        def key(r):
            coarse = tuple(norm(x[1], 4) if x[0] == "num" else x for x in r)
            return (repr(coarse), repr(r))
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not mismatches, mismatches[:5]
