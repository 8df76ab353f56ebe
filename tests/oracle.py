"""Compare a Spark job's rows with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(df, sql, base_dir, show=5):
    """Return a description of the differences ('' when equal as multisets)."""
    cols, got = rows_of_spark(df)
    want = rows_of_sql(duck(base_dir), sql, cols)
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return ""
    extra = list((cg - cw).elements())[:show]
    missing = list((cw - cg).elements())[:show]
    return f"spark rows {len(got)} vs sql rows {len(want)}; columns {cols}\nonly spark: {extra}\nonly sql: {missing}"
