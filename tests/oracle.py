"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("title_basics", "title_crew", "title_principals", "name_basics", "catalog_feed",
          "movie_store", "person_vectors", "vector_dump", "feature_spec", "rec_requests", "credit_links", "people_store",
          "text_encoder")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 6, columns=None):
    if columns is not None:
        assert df.columns == list(columns), df.columns
    got = normalise(df.collect(), digits)
    want = normalise(sql_rows(tables_dir, sql), digits)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: got {len(got)}, want {len(want)}\nextra: {extra}\nmissing: {missing}")
