"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("activity_daily", "activity_export", "logon_log", "email_log", "events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v, 6))) for v in row)


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset of rows, columns in order.

    Rows are aligned by sorting on values rounded to six digits, then
    compared field by field with a relative tolerance on floats.
    """
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = sorted((tuple(_norm(v, 17) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v, 17) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    if bad:
        # Fall back to an order-free match at nine digits, for rows whose
        # alignment was upset by values straddling a rounding boundary.
        missing = normalized(want) - normalized(got)
        extra = normalized(got) - normalized(want)
        assert not missing and not extra, (
            f"{len(bad)} rows differ, e.g. Spark {bad[0][0]} vs SQL {bad[0][1]}")
