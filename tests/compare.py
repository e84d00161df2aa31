"""Compare a Spark result with DuckDB SQL over the same raw tables.

Rows are compared as multisets: both sides are sorted on a normalized key and
matched pairwise. Doubles match within a relative tolerance; decimals, dates,
text and integers must be equal.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from fundmarts.sources.schemas import MARKET_DDL, RAW_TABLES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*RAW_TABLES, *MARKET_DDL):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (1, f"{f:.9e}" if f else "0")
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    return (1, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)):
        return Decimal(a) == Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL return the same rows; returns the row count."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_key_part(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_key_part(v) for v in r))
    for i, (g, e) in enumerate(zip(got, expected)):
        bad = [c for c, a, b in zip(cols, g, e) if not _same(a, b, rel)]
        assert not bad, f"row {i} differs in {bad}:\n spark {g}\n sql   {e}"
    return len(got)
