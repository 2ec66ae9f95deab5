"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["order_items", "products", "brands", "categories", "customers", "calendar",
              "api_responses"]


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()], df.columns


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def diff(spark_df, con, sql, limit: int = 5) -> list[str]:
    """Differences between the two results; an empty list when they agree."""
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        common = [c for c in s_cols if c in d_cols]
    else:
        common = list(s_cols)
    a = normalized(s_rows, common)
    b = normalized(d_rows, common)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} duckdb={len(b)}")
    only_a, only_b = _unmatched(a, b), _unmatched(b, a)
    if only_a or only_b:
        problems.append(f"{len(only_a)} spark-only rows, e.g. {only_a[:limit]}")
        problems.append(f"{len(only_b)} duckdb-only rows, e.g. {only_b[:limit]}")
    return problems


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(r1, r2) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) if isinstance(x, float) and isinstance(y, float)
               else x == y for x, y in zip(r1, r2))


def _unmatched(rows, others):
    """Rows of ``rows`` with no partner in ``others``; floats match within a relative 1e-9."""
    pool = {}
    for r in others:
        pool.setdefault(_exact_part(r), []).append(r)
    missing = []
    for r in rows:
        candidates = pool.get(_exact_part(r), [])
        for i, c in enumerate(candidates):
            if _close(r, c):
                candidates.pop(i)
                break
        else:
            missing.append(r)
    return missing
