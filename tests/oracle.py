"""Compare a job's DataFrame with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def assert_same(df, sql: str, data_dir: str, max_show: int = 5) -> int:
    """Assert the job output and the SQL result are the same multiset of rows."""
    cols = df.columns
    got = rows_of([r.asDict(recursive=True) for r in df.collect()], cols)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_records = [dict(zip(names, row)) for row in res.fetchall()]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    exp = rows_of(exp_records, cols)
    if got != exp:
        gs, es = set(got), set(exp)
        only_got = [r for r in got if r not in es][:max_show]
        only_exp = [r for r in exp if r not in gs][:max_show]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected\nonly in job: {only_got}\nonly in SQL: {only_exp}"
        )
    return len(got)
