"""Compare Spark results with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDED = ("api_pages", "schedule_responses", "weather_responses", "tracker_pages", "flight_records", "bts_monthly")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 1e15:
            return int(v)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in records), key=repr)


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return _rows(df.select(*columns).collect())


def sql_rows(con, sql: str, columns) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    return _rows(con.execute(f"SELECT {cols} FROM ({sql})").fetchall())


def assert_same(df, con, sql: str, columns=None):
    columns = list(columns or df.columns)
    got = spark_rows(df, columns)
    want = sql_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\noracle: {w}"
