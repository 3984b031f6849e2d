"""Comparison helpers: Spark rows and DuckDB rows as normalised multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(df, cols=None) -> Counter:
    """Multiset of normalised rows of a Spark DataFrame."""
    cols = cols or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(tables_dir: str, sql: str, cols: list[str]) -> Counter:
    """Multiset of normalised rows of a DuckDB statement over the tables of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in cur.fetchall())


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    got = rows(df)
    want = sql_rows(tables_dir, sql, df.columns)
    assert got == want, f"spark-only {list((got - want).items())[:3]}, sql-only {list((want - got).items())[:3]}"
