"""Shared fixtures: one local Spark session and DuckDB views over landed tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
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

TABLES = ["messages", "topics", "cells", "counter_exports", "cell_families", "cell_changes", "consumer_commits",
          "socket_lines", "row_snapshots"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # The shared folder is fixed when the session starts; tests supply one when none is configured.
        session.stop()
        session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="streamtally-test-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table of ``folder``."""
    if folder not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _DUCK[folder] = con
    return _DUCK[folder]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(folder: str, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in duck(folder).execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5):
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected;\n"
        f"missing {missing}\nextra {extra}")
