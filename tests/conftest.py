"""Shared fixtures: one local Spark session and DuckDB views over the feeds.

The folder holding the sf0.001, sf0.01 and sf0.1 feed folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from cardlake.schemas import FEEDS
from cardlake.session import local_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="cardlake-wh-")
    session = local_session(
        cores=4,
        extra={
            "spark.sql.warehouse.dir": warehouse,
            "spark.checkpoint.dir": os.path.join(warehouse, "_checkpoints"),
            "spark.sql.shuffle.partitions": "4",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_views(data_dir("sf0.01"))


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_bag(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
