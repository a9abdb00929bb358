"""Compare a Spark result with SQL stating the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
from collections import Counter

import duckdb

TABLES = ["loan_snapshots", "loan_category_codes", "published_counts", "purchase_lines", "movie_reviews"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canonical(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return canonical(value.tolist(), digits)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    try:
        return [tuple(canonical(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:10]
        extra = list((a - e).elements())[:10]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; "
            f"missing (first 10): {missing}; unexpected (first 10): {extra}"
        )


def explain_text(df, mode: str = "formatted") -> str:
    """The physical plan of ``df`` as printed by ``DataFrame.explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
