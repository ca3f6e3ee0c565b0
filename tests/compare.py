"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("actor_definitions", "workspaces", "actors", "connections", "jobs", "attempts",
          "stargazers", "stargazer_users", "star_records", "web_pages", "link_status")


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(location) / f"{t}.parquet"
        if path.exists():
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _coarse(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, float(f"{v:.3g}")) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close_rows(s: list[tuple], d: list[tuple]) -> bool:
    """Rows equal after sorting, floats compared with a relative tolerance (sums of
    doubles depend on the order they are added in)."""
    for a, b in zip(sorted(s, key=_coarse), sorted(d, key=_coarse)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, ordered: bool = False, limit: int = 5) -> str | None:
    """None when both results hold the same rows (as multisets unless ``ordered``),
    else a description of the first differences."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        if s == d:
            return None
        for i, (a, b) in enumerate(zip(s, d)):
            if a != b:
                return f"row {i} differs: {a} vs {b}"
        return f"row counts differ: {len(s)} vs {len(d)}"
    cs, cd = Counter(s), Counter(d)
    if cs == cd:
        return None
    if len(s) == len(d) and _close_rows(s, d):
        return None
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return (f"{len(s)} vs {len(d)} rows; only in spark: {only_s}; only in duckdb: {only_d}")
