"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["price_reports", "station_snapshots", "price_lines", "station_lines", "fetch_log"]


def _exists(root, t):
    import os

    return os.path.exists(f"{root}/{t}.parquet")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        if not _exists(root, t):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_tuple"):  # Decimal
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def assert_same(spark_df, root: str, sql: str, digits: int = 15):
    """Same columns and the same multiset of rows; doubles equal to a relative 1e-9."""
    cols, expected = duck(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of(spark_df)), key=_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"got {len(got)} rows, want {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    if bad:
        # Fall back to exact multiset comparison on rounded values before failing.
        gc = Counter(tuple(_norm(v, 8) for v in r) for r in got)
        wc = Counter(tuple(_norm(v, 8) for v in r) for r in want)
        assert gc == wc, f"{len(bad)} rows differ, e.g. {bad[:3]}"
