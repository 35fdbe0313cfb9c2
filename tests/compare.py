"""Comparing a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tests.conftest import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else "nan"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def norm_rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str, label: str = ""):
    got = norm_rows([tuple(r) for r in spark_df.collect()])
    want = norm_rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{label}: {g} != {w}"
