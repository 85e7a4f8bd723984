"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("tick_messages", "bar_landing", "bar_csv_lines", "ticker_reference")


def root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, (bool, int, str, dt.date, bytes)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(records, digits: int = 6):
    out = [tuple(_norm(x, digits) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, digits: int = 6):
    return rows([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6):
    return rows(con.execute(sql).fetchall(), digits)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, digits: int = 4):
    names = list(df.columns)
    got = spark_rows(df, digits=12)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows(res.fetchall(), digits=12)
    assert names == want_cols, f"columns differ: {names} vs {want_cols}"
    key = lambda r: tuple((x is None, str(type(x)), str(round(x, digits) if isinstance(x, float) else x))
                          for x in r)
    got, want = sorted(got, key=key), sorted(want, key=key)
    if len(got) != len(want) or not all(_close(g, w) for g, w in zip(got, want)):
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in Spark: {extra}\nonly in DuckDB: {missing}")
