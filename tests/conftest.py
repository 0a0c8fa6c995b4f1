"""Shared fixtures: one local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("feed_payloads", "airlines", "airports", "aircraft_types", "aircrafts", "flights",
          "flight_schedules", "flight_status_history", "status_updates")


def data_dir(scale: str = "sf0.01") -> str:
    """A folder of test tables under TEST_DATA_DIR: a scale (sf0.001, sf0.01, sf0.1) or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("flightlake-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="flightlake-test-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


# "odd" holds a small copy of the tables with nulls, repeated rows and repeated keys.
@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
