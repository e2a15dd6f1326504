"""Comparing a Spark result with DuckDB running reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from orderlake.sources.lake import LAKE_TABLES


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd tables, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert that a Spark frame and the SQL give the same columns and the same bag of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(folder, sql)
    assert s_names == d_names, (s_names, d_names)
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
    else:
        s_count, d_count = Counter(s_norm), Counter(d_norm)
        only_spark = list((s_count - d_count).elements())[:5]
        only_duck = list((d_count - s_count).elements())[:5]
        assert not only_spark and not only_duck, {"spark_only": only_spark, "duckdb_only": only_duck}
    return len(s_rows)
