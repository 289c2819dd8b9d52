"""Run reference SQL in DuckDB over a table folder and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, digits: int = 9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits)
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, folder: str, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the SQL result as multisets of normalized rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    if list(s_cols) != list(d_cols):
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((norm(r, digits) for r in s_rows), key=repr)
    b = sorted((norm(r, digits) for r in d_rows), key=repr)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_s = [x for x in a if repr(x) not in sb][:3]
    only_d = [x for x in b if repr(x) not in sa][:3]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only sql: {only_d}"
