"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(rows) -> list[tuple]:
    """Rows as sorted tuples of strings, so Spark and DuckDB values compare."""
    out = [tuple(None if v is None else str(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, x or "") for x in t))
