"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from subledger.operators.reference_sql import reads_marts, reference_sql
from tests.expected_marts import SCHEMAS, expected_marts


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fn in os.listdir(data_dir):
        if fn.endswith(".parquet"):
            con.execute(f"CREATE VIEW {fn[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, fn)}')")
    if reads_marts(sql):
        for name, table in expected_marts(data_dir).items():
            con.register(name, table)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null",)
    return (type(v).__name__, str(v))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_result(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, diff[:5]


def mart_sql(name: str) -> str:
    """SQL for a mart: its own reference statement, or the rows worked out in Python."""
    return f"SELECT * FROM {name}" if name in SCHEMAS else reference_sql(name)
