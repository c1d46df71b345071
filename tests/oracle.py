"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(warehouse: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the tables under ``warehouse``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(warehouse, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if type(v).__name__ == "Decimal":
        return round(float(v), 9)
    return v


def _rows(values) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in values]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, warehouse: str, sql: str) -> None:
    got = spark_df.collect()
    cols, want = duckdb_rows(warehouse, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    want_rows = _rows(want)
    got_rows = _rows([tuple(r) for r in got])
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert g == w, (g, w)
