"""Comparing Spark results with SQL run on DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "fct_transactions",
    "dim_item",
    "dim_time",
    "dim_customer",
    "dim_payment",
    "dim_store",
    "summary_staging",
    "dq_metrics",
)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, expected_rows) -> None:
    got = normalize(spark_df.collect())
    want = normalize(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
