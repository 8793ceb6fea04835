"""Run reference SQL in DuckDB over a table folder and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["complaints", "complaint_lines", "housing_developments", "precincts", "temperatures",
          "poverty_rates"]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def sql_rows(con, sql: str, columns, digits: int = 6):
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"reference SQL lacks columns {missing}; it has {names}")
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall())


def diff(spark_counter: Counter, sql_counter: Counter, limit: int = 5) -> str:
    only_spark = list((spark_counter - sql_counter).items())[:limit]
    only_sql = list((sql_counter - spark_counter).items())[:limit]
    return f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
