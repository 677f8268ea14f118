"""Shared fixtures: one local Spark session, DuckDB views over the same tables, comparison helpers.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest

from porchlight.session import build_session
from porchlight.sources.tables import MARKET_TABLES


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="porchlight-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="porchlight-test-ckpt-"))
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="porchlight-test-")


def table_root(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in MARKET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, places: int = 6, ordered: bool = False):
    """Row multisets equal, floats compared after rounding to ``places``."""
    a = [tuple(_norm(v, places) for v in r) for r in actual]
    e = [tuple(_norm(v, places) for v in r) for r in expected]
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"{x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 10 ** (-places) * max(1.0, abs(v)) * 1.5, f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare_with_sql(spark, job, sql: str, root_name: str = "sf0.01", places: int = 6, ordered: bool = False):
    root = table_root(root_name)
    df = job(spark, root)
    con = duck(root)
    expected = con.execute(sql).fetchall()
    got = spark_rows(df)
    assert_same_rows(got, expected, places=places, ordered=ordered)
    return df


# Columns that tests of built rows write; times are text as in exports.
COLUMNS = {
    "shop_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
    "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, exported_at timestamp_ntz",
    "buyers": "customer_id string, customer_unique_id string, customer_state string",
    "merchants": "seller_id string, seller_state string",
    "order_lines": "order_id string, seller_id string",
}


def write_rows(spark, root, table, rows, columns=None):
    """Write built rows as a table; orders come as (id, buyer, purchased, delivered, promised) or with all columns."""
    if table == "shop_orders":
        rows = [r if len(r) > 5 else (r[0], r[1], "delivered" if r[3] else "shipped", r[2], r[2], r[2], r[3], r[4], datetime(2020, 1, 1)) for r in rows]
    spark.createDataFrame(rows, columns or COLUMNS[table]).write.mode("overwrite").parquet(f"{root}/{table}.parquet")
