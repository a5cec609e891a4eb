"""Compare a Spark result with the DuckDB reference SQL of the same job."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from panelcast.oracle import sql_for
from panelcast.sources.tables import SCHEMAS

DIGITS = 6


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, DIGITS)
        return 0.0 if r == 0 else r
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=2e-6)
    return x == y


def _pair_close(a: Counter, b: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only by float rounding."""
    left = list(a.elements())
    right = list(b.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if len(row) == len(other) and all(_close(x, y) for x, y in zip(row, other)):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def compare(df, con, job: str, sql: str | None = None) -> tuple[Counter, Counter]:
    """Rows only in Spark and rows only in the reference, as multisets."""
    columns = df.columns
    a = rows_of_spark(df, columns)
    b = rows_of_sql(con, sql or sql_for(job), columns)
    only_a, only_b = a - b, b - a
    if only_a and only_b and sum(only_a.values()) < 5000:
        only_a, only_b = _pair_close(only_a, only_b)
    return only_a, only_b
