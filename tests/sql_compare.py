"""Compare a job's rows with a reference SQL query run by DuckDB on the same tables."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def normalise(v):
    """Comparable form of a value: doubles to six places, timestamps in UTC,
    lists as tuples."""
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return "nan" if math.isnan(v) else round(float(v), 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS "
                        f"SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalise(v) for v in row) for row in cur.fetchall()]


def differences(df, sql: str, tables_dir: str) -> str | None:
    """None when the job's rows equal the SQL's as multisets, else a short report."""
    got = [tuple(normalise(v) for v in row) for row in df.collect()]
    cols, want = run_sql(sql, tables_dir)
    if cols != df.columns:
        return f"columns differ: {df.columns} vs {cols}"
    g, w = collections.Counter(got), collections.Counter(want)
    if g == w:
        return None
    return (f"{len(got)} vs {len(want)} rows; only job: {list((g - w).elements())[:3]}; "
            f"only SQL: {list((w - g).elements())[:3]}")
