"""Helpers that compare a Spark result with DuckDB SQL or with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from tagtide.sources.tables import TABLES


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` over the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def as_multiset(rows, columns) -> list[tuple]:
    """Rows as a sorted list of tuples over ``columns`` (order-free compare)."""
    if isinstance(rows, pd.DataFrame):
        records = rows[columns].astype(object).itertuples(index=False, name=None)
    else:
        records = ([r[c] for c in columns] for r in rows)
    out = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))


def assert_same_rows(spark_df, expected, columns=None):
    columns = columns or spark_df.columns
    got = as_multiset(spark_df.collect(), columns)
    want = as_multiset(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
