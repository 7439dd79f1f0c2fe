"""Comparing Spark results with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["trips_landed", "trip_messages", "api_pages", "trip_attachments",
          "community_areas", "contract_fields"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        v = v.item()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, f"{float(v):030.10f}") if isinstance(v, (int, float)) else (2, str(v))
                 for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Equal as multisets of rows, columns in the same order, floats close."""
    assert list(actual.columns) == list(expected.columns)
    a, b = rows_of(actual), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(
                    float(u), float(v), rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
