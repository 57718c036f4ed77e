"""Compare a Spark job's rows with DuckDB oracle SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("export_files", "export_rows", "ticket_store", "tool_calls")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(spark_df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark rows and the SQL rows (empty when equal)."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    problems = []
    if list(want.columns) != columns:
        problems.append(f"columns differ: spark={columns} sql={list(want.columns)}")
        common = [c for c in columns if c in want.columns]
    else:
        common = columns
    a, b = rows_of(got, common), rows_of(want, common)
    if len(a) != len(b):
        problems.append(f"row count: spark={len(a)} sql={len(b)}")
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb], [r for r in b if r not in sa]
    for r in only_a[:limit]:
        problems.append(f"only in spark: {r}")
    for r in only_b[:limit]:
        problems.append(f"only in sql:   {r}")
    return problems
