"""Comparing a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "viewer_profiles",
    "title_views",
    "title_catalog",
    "title_vectors",
    "label_history",
    "object_versions",
    "genre_centroids",
    "habit_centroids",
    "segment_names",
)


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _normal(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _normal(x)) for k, x in v.items()))
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple, np.ndarray, dict)):
                try:
                    if pd.isna(v) and not (isinstance(v, float) and math.isnan(v)):
                        v = None
                except (TypeError, ValueError):
                    pass
            row.append(_normal(v))
        out.append(tuple(row))
    return out


def _sort_key(row, digits=6):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((1, f"{round(float(v), digits):.{digits}f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None, rtol=1e-9, atol=1e-9, digits=6):
    """The Spark result equals ``expected`` as a multiset, floats within tolerance."""
    columns = list(columns or spark_df.columns)
    got = [tuple(_normal(v) for v in r) for r in spark_df.select(*columns).collect()]
    a = sorted(got, key=lambda r: _sort_key(r, digits))
    b = sorted(_rows(expected, columns), key=lambda r: _sort_key(r, digits))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(u, v, rtol, atol) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
