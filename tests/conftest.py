"""Shared fixtures: a local Spark session, the input folders and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripmart-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tripmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables as views, in a UTC session."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("taxi_trips", "trip_feed", "feed_uploads", "load_requests"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines agree on."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000000001")) if v == v else v
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in duck(data_dir).execute(sql).fetchall()]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False):
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
