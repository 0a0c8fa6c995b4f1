"""Loads of several tables are visible whole or not at all, in files and in a database."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from flightlake.plans import daily_load, jobs
from flightlake.session import DEFAULT_NOW
from flightlake.store import StoredTable, begin_load, finished_loads
from flightlake.tables import read_table
from tests.conftest import data_dir, rows_of_spark

LOADED = daily_load.LOADED


@pytest.fixture(scope="module")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def whole(spark, small, tmp_path_factory) -> dict[str, list]:
    """What one unbroken load adds to each table."""
    out = str(tmp_path_factory.mktemp("whole"))
    jobs.ingest_feed(spark, small, out=out)
    return added(spark, out)


def added(spark, root: str) -> dict[str, list]:
    return {name: rows_of_spark(table.read()) if (table := StoredTable(spark, name, root)).batch_ids() else []
            for name in (*LOADED, "feed_flights")}


class Broken(Exception):
    pass


def breaks_after(monkeypatch, writes: int, target, name: str) -> None:
    real, left = getattr(target, name), [writes]

    def write(*args):
        if not left[0]:
            raise Broken
        left[0] -= 1
        return real(*args)

    monkeypatch.setattr(target, name, write)


@pytest.mark.parametrize("writes", [0, 2, 5, 7])
def test_a_load_that_breaks_off_shows_nothing(spark, small, whole, tmp_path, monkeypatch, writes):
    out = str(tmp_path)
    with monkeypatch.context() as patched:
        breaks_after(patched, writes, StoredTable, "append")
        with pytest.raises(Broken):
            jobs.ingest_feed(spark, small, out=out)
    assert not any(added(spark, out).values())
    jobs.ingest_feed(spark, small, out=out)
    assert added(spark, out) == whole
    jobs.ingest_feed(spark, small, out=out)  # a finished load adds nothing again
    assert added(spark, out) == whole


def test_daily_loads_add_up_to_one_load(spark, small, whole, tmp_path, monkeypatch):
    out = str(tmp_path)
    with monkeypatch.context() as patched:
        breaks_after(patched, 5, daily_load, "_write_days")
        with pytest.raises(Broken):
            jobs.ingest_feed_by_day(spark, small, out=out)
    assert not any(added(spark, out).values())
    history = jobs.ingest_feed_by_day(spark, small, out=out).collect()
    assert added(spark, out) == whole
    days = {r.landed_at.date() for r in read_table(spark, small, "feed_payloads").collect()}
    assert len(history) == 5 * len(days) and {r.load_date for r in history} == days
    first_flight = {r.payload_id: r.landed_at.date() for r in read_table(spark, small, "feed_payloads").collect()}
    flights = StoredTable(spark, "feed_flights", out).read().collect()
    for row in history:
        if row.table_name == "flights":
            ids = [f.flight_id for f in flights if first_flight[f.payload_id] == row.load_date]
            assert (row.added_rows, row.first_id, row.last_id) == (len(ids), min(ids, default=None), max(ids, default=None))
        table = StoredTable(spark, row.table_name, out, f"{small}/{row.table_name}.parquet")
        day = int(row.load_date.strftime("%Y%m%d"))
        if row.load_date in (min(days), max(days)):
            assert table.read(before=day + 1).count() == row.visible_rows


def test_later_days_continue_the_ids(spark, small, whole, tmp_path):
    payloads = read_table(spark, small, "feed_payloads")
    tables = {n: StoredTable(spark, n, str(tmp_path), f"{small}/{n}.parquet") for n in LOADED}
    tables |= {n: StoredTable(spark, n, str(tmp_path)) for n in ("feed_flights", "feed_quarantine", "seed_clashes")}
    middle = sorted(r.landed_at for r in payloads.collect())[5].replace(hour=0, minute=0, second=0, microsecond=0)
    early = daily_load.load_days(payloads.where(F.col("landed_at") < F.lit(middle)), tables, DEFAULT_NOW)
    late = daily_load.load_days(payloads, tables, DEFAULT_NOW)
    assert early and late and max(early) < min(late)
    assert finished_loads(spark, str(tmp_path)) == early + late
    assert added(spark, str(tmp_path)) == whole


def test_a_batch_can_be_read_back_before_its_load_is_finished(spark, tmp_path):
    table = StoredTable(spark, "flights", str(tmp_path))
    begin_load(spark, table.root, 3)
    table.append(spark.range(5), 3)
    assert table.batch(3).count() == 5 and table.batch_ids() == []
