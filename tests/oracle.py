"""Compare a Spark DataFrame with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["topic_records", "consumer_offsets", "marker_events", "playback_events", "kv_snapshot", "events"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of `root` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, _rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, _rows([dict(zip(cols, r)) for r in rel.fetchall()], cols)


def compare(df, con, sql, limit: int = 5):
    """Return a list of differences (empty when the results are equal as multisets)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} duckdb={dcols}")
        return problems
    if srows != drows:
        from collections import Counter

        cs, cd = Counter(srows), Counter(drows)
        only_s = list((cs - cd).elements())
        only_d = list((cd - cs).elements())
        problems.append(f"rows differ: spark={len(srows)} duckdb={len(drows)}")
        problems.append(f"only in spark: {only_s[:limit]}")
        problems.append(f"only in duckdb: {only_d[:limit]}")
    return problems
