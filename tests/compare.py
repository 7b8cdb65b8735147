"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import os
import math

import duckdb

TABLES = ("places", "place_updates", "site_requests", "categories")


def data_root() -> str:
    """The folder that holds the test tables."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, digits))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    if v is None:
        return ("none",)
    return ("v", v)


def canonical(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> int:
    """Assert equal column names and equal rows (as multisets, floats rounded)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = canonical(got, digits), canonical(expected, digits)
    if a != b:
        missing = [r for r in b if r not in a][:3]
        extra = [r for r in a if r not in b][:3]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"[:3000]
        )
    return len(got)
