"""Comparing a job's rows with its reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "pm", "locations", "jobplan", "joblabor", "pmsequence", "pmstatus", "workorder",
    "labtrans", "pmforecast", "pmforecastjp", "alndomain",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(df, sql: str, tables_dir: str, ordered_by: list[str] | None = None) -> None:
    """Assert the DataFrame holds the same multiset of rows as the SQL.

    With ``ordered_by``, also assert the rows come in the same order of those
    columns.
    """
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalise(actual), normalise(expected)
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(a)} actual vs {len(e)} expected\n"
            f"missing (first 5): {missing}\nextra (first 5): {extra}"
        )
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        ka = [tuple(r[i] for i in idx) for r in a]
        ke = [tuple(r[i] for i in idx) for r in e]
        assert ka == ke, "row order differs"
