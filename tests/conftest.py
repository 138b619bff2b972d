"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ridelake.session import build_session

TABLES = ["zone_lookup", "green_trips", "yellow_trips", "fhv_trips", "hvfhv_trips",
          "ride_messages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridelake-tests-")
    session = build_session("local[4]", app_name="ridelake-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": scratch + "/shared"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return path


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder for one test's outputs."""
    from ridelake.session import work_dir

    return work_dir(spark, "test")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows) -> list[tuple]:
    """Rows as sorted, comparable tuples (order-insensitive multiset)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str):
    got = rows_of(df.collect())
    expected = duck_rows(tables_dir, sql)
    assert len(got) == len(expected)
    assert got == expected
