"""Shared fixtures: one local Spark session and DuckDB views over the exported tables."""

from __future__ import annotations

import os
import sys
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLE_NAMES = [
    "receipt_messages",
    "staging_receipts",
    "sku_costs",
    "sku_compensations",
    "promotions",
    "dim_sku",
    "dim_store",
    "dim_date",
    "fact_sales",
    "supplier_prices",
    "topic_records",
    "sales_dashboard_today",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="tillroll-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return scale_dir("odd")


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb_views(folder)
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, folder: str, sql: str):
    got = spark_rows(df)
    want = sql_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != SQL {w}"
