"""Row builders, key lookups and appends of the feed, compared with the record-at-a-time model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from flightlake.plans import jobs
from flightlake.session import DEFAULT_NOW
from flightlake.tables import read_table
from tests import feed_model as M
from tests.conftest import data_dir

NOW = DEFAULT_NOW.replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="module")
def records(spark, folder) -> list[tuple]:
    """(payload_id, pos, normalized record) in feed order."""
    found, _ = M.feed([r.asDict() for r in read_table(spark, folder, "feed_payloads").collect()])
    return [(pid, pos, M.normalize(rec)) for pid, pos, _, rec in found]


@pytest.fixture(scope="module")
def ids(spark, folder) -> dict[str, dict[str, int]]:
    """The least id of every stored code."""
    found = {}
    for table, key in (("airlines", "airline_id"), ("airports", "airport_id")):
        codes = found[table] = {}
        for r in read_table(spark, folder, table).collect():
            if r.iata_code is not None:
                code = r.iata_code.rstrip(" ")
                codes[code] = min(codes.get(code, r[key]), r[key])
    return found


def plain(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def times(n: dict) -> tuple:
    return tuple(n[c].replace(tzinfo=None) for c in ("scheduled_departure", "scheduled_arrival"))


def test_each_record_gives_its_rows(spark, folder, records):
    assert plain(jobs.airline_rows(spark, folder)) == sorted(
        ((p, i, n["airline_code"], n["airline_code"], n["airline_name"], "Unknown", "Unknown", 2000, NOW, NOW)
         for p, i, n in records), key=repr)
    assert plain(jobs.airport_rows(spark, folder)) == sorted(
        ((p, i, slot, n[c], n[c], "Unknown Airport", "Unknown", "Unknown", NOW, NOW)
         for p, i, n in records for slot, c in enumerate(("departure_code", "arrival_code"))), key=repr)
    assert plain(jobs.flight_rows(spark, folder)) == sorted(
        ((p, i, n["flight_number"], 1, 1, 1, 2, *times(n), None, None, "scheduled", NOW, NOW) for p, i, n in records), key=repr)


def test_codes_are_looked_up(spark, folder, records, ids):
    codes = {n["airline_code"] for _, _, n in records}
    assert plain(jobs.airline_code_exists(spark, folder)) == sorted(
        ((c, c.rstrip(" ") in ids["airlines"]) for c in codes), key=repr)
    assert plain(jobs.feed_flight_keys(spark, folder)) == sorted(
        ((p, i, ids["airlines"].get(n["airline_code"].rstrip(" ")), ids["airports"].get(n["departure_code"].rstrip(" ")),
          ids["airports"].get(n["arrival_code"].rstrip(" "))) for p, i, n in records), key=repr)


def test_airlines_and_airports_grow_by_first_appearance(spark, folder, records, ids):
    want = []
    for entity, table, width, found in (
            ("airline", "airlines", 3, [(n["airline_code"], n["airline_name"]) for _, _, n in records]),
            ("airport", "airports", 4, [(n[c], "Unknown Airport") for _, _, n in records
                                        for c in ("departure_code", "arrival_code")])):
        known = set(ids[table])
        number = max(r[0] for r in read_table(spark, folder, table).select(f"{entity}_id").collect())
        for code, name in found:
            if code.rstrip(" ") not in known:
                known.add(code.rstrip(" "))
                number += 1
                want.append((entity, number, code.rstrip(" "), code.ljust(width), name))
    got = [(r.entity, r.new_id, r.iata_code.rstrip(" "), r.icao_code, r.name)
           for r in jobs.grow_airlines_airports(spark, folder).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_the_feed_appended_twice(spark, folder, records):
    top = max(r.flight_id for r in read_table(spark, folder, "flights").select("flight_id").collect())
    want = [(top + copy * len(records) + k, copy + 1, n["flight_number"], *times(n), "scheduled")
            for copy in (0, 1) for k, (_, _, n) in enumerate(records, 1)]
    assert sorted(map(tuple, jobs.append_feed_twice(spark, folder).collect())) == sorted(want)


def groups_that_may_hold(target, column: str, value) -> tuple[int, int]:
    """How many row groups could hold ``value`` by their statistics, and how many there are."""
    held = total = 0
    for file in target.glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.to_arrow_schema().names.index(column)
        for group in range(meta.num_row_groups):
            stats = meta.row_group(group).column(at).statistics
            total += 1
            held += stats.min <= value <= stats.max
    return held, total
