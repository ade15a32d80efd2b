"""Shared fixtures: a local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="proxiloc-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("proxiloc-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def normalise(value):
    """A comparable form of a result value: instants as epoch micros, floats rounded."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=UTC)
        return round((value - EPOCH) / dt.timedelta(microseconds=1))
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str, tables=("beacon_messages", "sniffer_readings", "location_history", "current_locations")) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())
