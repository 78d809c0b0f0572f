"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

from readerscope import schemas


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table of ``root`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9,
            ordered: bool = False) -> list[str]:
    """Return a list of differences (empty when both sides agree)."""
    cols = spark_df.columns
    got = rows_of(spark_df)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    problems = []
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} vs sql {want_cols}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs sql {len(want)}")

    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)

    if not ordered:
        got = sorted(got, key=key)
        want = sorted(want, key=key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            diffs = [(c, a, b) for c, a, b in zip(cols, g, w) if not _close(a, b, rel)]
            problems.append(f"row {i}: {diffs[:6]}")
            if len(problems) > 8:
                break
    return problems
