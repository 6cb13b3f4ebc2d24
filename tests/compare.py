"""Helpers that compare Spark results with reference results row by row."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("coins", "snapshot_files", "price_ticks", "hub_coins", "sat_prices")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the stored tables of ``base`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if pd.isna(v) if not isinstance(v, (tuple, list)) else False:
        return None
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key, columns=None, rel=1e-9, abs_tol=1e-12):
    """Same rows by ``key``; other columns equal within a float tolerance."""
    columns = list(columns or expected.columns)
    key = list(key)
    assert len(actual) == len(expected), f"row count {len(actual)} != expected {len(expected)}"
    a = {r[: len(key)]: r for r in rows(actual, key + [c for c in columns if c not in key])}
    e = {r[: len(key)]: r for r in rows(expected, key + [c for c in columns if c not in key])}
    assert len(a) == len(actual), "duplicate keys in actual result"
    missing = [k for k in e if k not in a]
    assert not missing, f"{len(missing)} expected keys missing, e.g. {missing[:3]}"
    names = key + [c for c in columns if c not in key]
    bad = []
    for k, er in e.items():
        ar = a[k]
        for name, x, y in zip(names, ar, er):
            if not _close(x, y, rel, abs_tol):
                bad.append((k, name, x, y))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"


def assert_same_multiset(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9, abs_tol=1e-12):
    """Same rows as multisets, for results without a key."""
    columns = list(columns or expected.columns)
    a = sorted(rows(actual, columns), key=_sort_key)
    e = sorted(rows(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for x, y in zip(a, e):
        assert all(_close(u, v, rel, abs_tol) for u, v in zip(x, y)), f"{x} != {y}"
