"""Status updates in micro-batches, also late and repeated ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from flightlake.plans.status import plan_status_updates
from flightlake.spec import STATUS_UPDATES_SCHEMA
from flightlake.store import StoredTable
from flightlake.streaming import status as status_stream
from flightlake.streaming.status import apply_status_batch, status_summary, status_tables, write_flights
from tests.conftest import data_dir, rows_of_spark

NOW = dt.datetime(2024, 5, 1)


def updates_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in STATUS_UPDATES_SCHEMA) for r in rows],
                                 STATUS_UPDATES_SCHEMA)


@pytest.mark.parametrize("whole_state_every", [2, 50])
def test_late_updates_count_by_their_place(spark, tmp_path, monkeypatch, whole_state_every):
    monkeypatch.setattr(status_stream, "WHOLE_STATE_EVERY", whole_state_every)
    draw = random.Random(3)
    flights = spark.createDataFrame([(i, "scheduled") for i in range(1, 7)], "flight_id long, status string")
    columns = {"seq": None, "flight_id": None, "status": None, "status_time": None}
    rows = [columns | {"seq": seq, "flight_id": draw.randint(1, 7), "status": draw.choice(["delayed", "boarding", None]),
                       "status_time": NOW + dt.timedelta(minutes=seq)} for seq in range(1, 41)]
    rows.append(columns | {"seq": 41, "flight_id": 6, "status": "landed", "status_time": NOW})

    base = f"{data_dir('sf0.001')}/flight_status_history.parquet"
    tables = status_tables(spark, str(tmp_path), base)
    late = rows[:-1]
    draw.shuffle(late)
    # The highest number comes first, some rows come twice, and the last batch is replayed.
    for batch, part in enumerate([rows[-1:] + late[:12], late[8:25], late[20:], late[20:]]):
        apply_status_batch(updates_of(spark, part), min(batch, 2), flights, tables, NOW)

    history = spark.read.parquet(base)
    whole = plan_status_updates(flights, history, updates_of(spark, rows), NOW)
    assert rows_of_spark(status_summary(flights, tables)) == rows_of_spark(whole.summary)
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/flights.parquet")
    flown = write_flights(stored, tables, str(tmp_path / "flights"), NOW)
    # The stream never saw flight 7 among its flights.
    want = plan_status_updates(stored, history, updates_of(spark, [r for r in rows if r["flight_id"] < 7]), NOW).flights
    assert rows_of_spark(flown) == rows_of_spark(want)
    logged = tables["flight_status_history"].read().join(history.select("status_history_id"), "status_history_id", "left_anti")
    changes = ["flight_id", "status", "status_time"]
    found = rows_of_spark(logged.select(*changes))
    assert set(rows_of_spark(whole.history.select(*changes))) <= set(found) and len(found) == len(set(found))


def test_updates_in_order_read_no_earlier_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(status_stream, "WHOLE_STATE_EVERY", 3)
    flights = spark.createDataFrame([(1, "scheduled"), (2, "scheduled")], "flight_id long, status string")
    tables = status_tables(spark, str(tmp_path), f"{data_dir('sf0.001')}/flight_status_history.parquet")
    read, batches = StoredTable.read, []

    def noted(table, before=None, schema_from=None, since=0):
        if before:
            batches.append((table.name, before - since))
        return read(table, before, schema_from, since)

    monkeypatch.setattr(StoredTable, "read", noted)
    for batch in range(7):
        rows = [{"seq": 2 * batch + flight, "flight_id": flight, "status": f"step {batch // flight}"} for flight in (1, 2)]
        apply_status_batch(updates_of(spark, rows), batch, flights, tables, NOW)
    assert {name for name, _ in batches} == {"last_updates"} and max(n for _, n in batches) == 3
    summary = {r.flight_id: (r.new_status, r.changes) for r in status_summary(flights, tables).collect()}
    assert summary == {1: ("step 6", 7), 2: ("step 3", 4)}
    ids = [r[0] for r in tables["flight_status_history"].read().select("status_history_id").distinct().collect()]
    assert max(ids) - 11 == max(r[0] for r in spark.read.parquet(tables["flight_status_history"].base)
                                .select("status_history_id").collect())
