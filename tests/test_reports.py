"""Marts and reports compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from fractions import Fraction
from statistics import median

import pytest
from pyspark.sql import functions as F

from flightlake.operators import keys as K
from flightlake.operators.medians import exact_medians
from flightlake.plans import flight_mart, jobs
from flightlake.session import DEFAULT_NOW
from flightlake.sources.catalog import create_tables, first_load
from flightlake.store import StoredTable
from flightlake.tables import read_table
from tests.conftest import data_dir, rows_of_spark

TABLES = ("flights", "airlines", "airports", "aircrafts", "aircraft_types", "flight_schedules", "flight_status_history")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder) -> dict[str, list[dict]]:
    return {name: [r.asDict() for r in read_table(spark, folder, name).collect()] for name in TABLES}


def by_key(rows: list[dict], key: str) -> dict:
    return {r[key]: r for r in rows}


def test_flight_mart_spells_out_every_flight(spark, folder, rows, tmp_path):
    airlines, airports = by_key(rows["airlines"], "airline_id"), by_key(rows["airports"], "airport_id")
    aircrafts, types = by_key(rows["aircrafts"], "aircraft_id"), by_key(rows["aircraft_types"], "aircraft_type_id")
    want = {}
    for f in rows["flights"]:
        craft = aircrafts.get(f["aircraft_id"], {})
        start, end = airports.get(f["departure_airport_id"], {}), airports.get(f["arrival_airport_id"], {})
        want[f["flight_id"]] = (
            f["scheduled_departure"].date(), airlines.get(f["airline_id"], {}).get("iata_code"), start.get("iata_code"),
            start.get("city"), end.get("country"), craft.get("registration_number"),
            types.get(craft.get("aircraft_type_id"), {}).get("model_name"), f["status"])
    target = str(tmp_path / "mart")
    got = flight_mart.write_flight_mart({n: read_table(spark, folder, n) for n in jobs.FEED_TABLES}, target)
    assert got.columns == flight_mart.COLUMNS and got.count() == len(rows["flights"])
    assert {r.flight_id: (r.flight_date, r.airline_code, r.departure_code, r.departure_city, r.arrival_country,
                          r.registration_number, r.model_name, r.status) for r in got.collect()} == want


def test_flight_mart_leaves_nothing_of_an_earlier_run(spark, tmp_path):
    folder, target = data_dir("sf0.001"), str(tmp_path / "mart")
    tables = {n: read_table(spark, folder, n) for n in jobs.FEED_TABLES}
    flight_mart.write_flight_mart(tables, target)
    before = {d for d in os.listdir(target) if d.startswith("flight_date=")}
    fewer = tables | {"flights": tables["flights"].where("scheduled_departure < '2025-02-01'")}
    assert flight_mart.write_flight_mart(fewer, target).count() == fewer["flights"].count()
    after = {d for d in os.listdir(target) if d.startswith("flight_date=")}
    assert after < before and max(after) < "flight_date=2025-02-01"
    with pytest.raises(ValueError, match="refusing"):
        flight_mart.write_flight_mart(tables | {"flights": tables["flights"].join(
            spark.read.parquet(target).select("flight_id"), "flight_id")}, target)


def test_timetable_gives_every_dated_flight(spark, folder, rows, tmp_path):
    time = re.compile(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?", re.ASCII)
    stored, want, aside = {}, {}, set()
    for f in rows["flights"]:
        key = (f["airline_id"], f["flight_number"], f["scheduled_departure"].date())
        stored[key] = min(stored.get(key, f["flight_id"]), f["flight_id"])
    for s in rows["flight_schedules"]:
        times = [s["scheduled_departure_time"], s["scheduled_arrival_time"]]
        if not (all(t and time.fullmatch(t) for t in times) and re.fullmatch("[1-7]+", s["days_of_operation"] or "")
                and s["effective_from"] and s["effective_until"] and s["effective_from"] <= s["effective_until"]
                and s["departure_airport_id"] != s["arrival_airport_id"]):
            aside.add(s["schedule_id"])
            continue
        leaves, lands = map(dt.time.fromisoformat, times)
        day = s["effective_from"]
        while day <= s["effective_until"]:
            if str(day.isoweekday()) in s["days_of_operation"]:
                start, end = dt.datetime.combine(day, leaves), dt.datetime.combine(day, lands)
                want[s["schedule_id"], day] = (start, end if end >= start else end + dt.timedelta(1),
                                               stored.get((s["airline_id"], s["flight_number"], day)))
            day += dt.timedelta(1)
    got = jobs.flights_of_timetable(spark, folder, out=str(tmp_path)).collect()
    assert len(got) == len(want)
    assert {(r.schedule_id, r.flight_date): (r.scheduled_departure, r.scheduled_arrival, r.flight_id) for r in got} == want
    listed = StoredTable(spark, "timetable_set_aside", str(tmp_path)).read().collect()
    assert {r.schedule_id for r in listed} == aside and all(r.broken_rules for r in listed)


def test_punctuality_equals_plain_medians(spark, folder, rows):
    first = {}
    for f in sorted(rows["flights"], key=lambda f: f["flight_id"]):
        first.setdefault((f["flight_number"], f["scheduled_departure"]), f)
    groups = defaultdict(list)
    for f in first.values():
        groups[f["airline_id"], f["departure_airport_id"], f["scheduled_departure"].date().replace(day=1)].append(f)

    def late(flights: list[dict], event: str) -> list[Fraction]:
        return [Fraction((f[f"actual_{event}"] - f[f"scheduled_{event}"]) // dt.timedelta(microseconds=1), 60_000_000)
                for f in flights if f[f"actual_{event}"]]

    got = {(r.airline_id, r.departure_airport_id, r.month): r for r in jobs.punctuality_by_month(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, flights in groups.items():
        row = got[key]
        assert (row.flights, row.cancelled) == (len(flights), sum(f["status"].strip(" ").lower() == "cancelled" for f in flights))
        for event, number in (("departure", row.departed), ("arrival", row.arrived)):
            delays = late(flights, event)
            want = (float(sum(delays) / len(delays)), float(median(delays))) if delays else (None, None)
            assert number == len(delays)
            assert (row[f"mean_{event}_delay"], row[f"median_{event}_delay"]) == (
                pytest.approx(want[0]) if delays else None, pytest.approx(want[1]) if delays else None)


def test_a_group_with_a_third_of_all_rows_has_its_exact_median(spark):
    rows = [(5 if i % 3 == 0 else i % 40, (i * 7919) % 1000 if i % 10 else None, i) for i in range(6000)]
    got = exact_medians(spark.createDataFrame(rows, "hub int, late long, id long"), ["hub"], "late", "id").collect()
    want = {hub: median(late for h, late, _ in rows if h == hub and late is not None) for hub, late, _ in rows if late}
    assert {r.hub: r["median"] for r in got} == want


def test_namespace_is_created_once(spark, folder, rows, tmp_path):
    name = f"airport_{os.path.basename(folder).replace('.', '_')}"
    create_tables(spark, name, str(tmp_path / name))
    loaded = first_load(spark, name, {n: read_table(spark, folder, n) for n in TABLES}).collect()
    for table in TABLES:
        columns = sorted((r for r in loaded if r.table_name == table), key=lambda r: r.position)
        stored = read_table(spark, folder, table)
        assert [(r.column_name, r.data_type) for r in columns] == stored.dtypes
        assert [r.position for r in columns] == list(range(1, len(columns) + 1))
        assert all(r.created_rows == 0 for r in columns)
        assert [r.loaded_values for r in columns] == [sum(x[c] is not None for x in rows[table]) for c in stored.columns]
    with pytest.raises(ValueError, match="already has"):
        create_tables(spark, name)
    assert spark.table(f"{name}.flights").count() == len(rows["flights"])


def test_status_log_is_complete_after_a_repair(spark, folder, rows, tmp_path):
    last = {}
    for h in rows["flight_status_history"]:
        place = (h["status_time"], h["status_history_id"])
        if h["flight_id"] not in last or place > last[h["flight_id"]][0]:
            last[h["flight_id"]] = (place, h["status"])
    now, want = DEFAULT_NOW.replace(tzinfo=None), []
    for f in sorted(rows["flights"], key=lambda f: f["flight_id"]):
        place, status = last.get(f["flight_id"], (None, "scheduled"))
        if f["status"] != status:
            time = f["updated_at"] or now
            want.append((f["flight_id"], f["status"], max(time, place[0]) if place else time))
    top = max(h["status_history_id"] for h in rows["flight_status_history"])
    got = sorted(jobs.status_log_repaired(spark, folder, out=str(tmp_path)).collect())
    assert [(r.flight_id, r.status, r.status_time) for r in got] == want
    assert [r.status_history_id for r in got] == list(range(top + 1, top + 1 + len(want)))
    from flightlake.plans.history_repair import missing_entries
    whole = StoredTable(spark, "flight_status_history", str(tmp_path), f"{folder}/flight_status_history.parquet").read()
    assert missing_entries(read_table(spark, folder, "flights"), whole, DEFAULT_NOW).count() == 0


def test_seeds_take_defaults_for_what_they_do_not_state(spark):
    folder = data_dir("sf0.001")
    airlines = K.seed_airlines(read_table(spark, folder, "airlines"), DEFAULT_NOW, ({"airline_id": -1}, {
        "airline_id": -2, "airline_name": "Own", "founded_year": 1999}))
    assert rows_of_spark(airlines.where("airline_id < 0").drop("created_at", "updated_at")) == [
        (-1, "Unknown Airline", "UNK", "UNK", "Unknown", "Unknown", 2000), (-2, "Own", "UNK", "UNK", "Unknown", "Unknown", 1999)]
    types = K.seed_aircraft_types(read_table(spark, folder, "aircraft_types"), DEFAULT_NOW,
                                  ({"aircraft_type_id": -1, "length_m": "39.555"},)).where("aircraft_type_id < 0").first()
    assert (types.model_name, types.capacity, float(types.length_m), float(types.height_m)) == ("Unknown Model", 0, 39.56, 0)
    with pytest.raises(ValueError):
        K.seed_aircraft_types(read_table(spark, folder, "aircraft_types"), DEFAULT_NOW,
                              ({"aircraft_type_id": -1, "length_m": "9999.995"},))
    port = K.seed_airports(read_table(spark, folder, "airports"), DEFAULT_NOW, ({"airport_id": -1, "code": "XYZ"},)).where(
        F.col("airport_id") < 0).first()
    assert (port.airport_name, port.iata_code, port.icao_code, port.city) == ("Unknown Airport", "XYZ", "XYZ ", "Unknown")
