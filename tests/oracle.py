"""Compare a Spark result with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from vitrine.sources.schemas import RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def diff(df, sql: str, folder: str) -> str | None:
    """None when the rows and column names agree, else a short report."""
    got = [tuple(r) for r in df.collect()]
    cols, exp = duck_rows(sql, folder)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    a, b = bag(got), bag(exp)
    if a != b:
        problems.append(
            f"rows {len(got)} vs {len(exp)}; spark-only {list((a - b).items())[:3]}; sql-only {list((b - a).items())[:3]}"
        )
    return "; ".join(problems) or None
