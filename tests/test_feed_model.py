"""Feed jobs compared with the record-at-a-time model over the whole test feed."""

from __future__ import annotations

import pytest

from flightlake.plans import jobs
from flightlake.store import StoredTable
from flightlake.tables import read_table
from tests import feed_model as M


@pytest.fixture(scope="module")
def inputs(spark, folder):
    payloads = [r.asDict() for r in read_table(spark, folder, "feed_payloads").collect()]
    airlines = [r.asDict() for r in read_table(spark, folder, "airlines").collect()]
    airports = [r.asDict() for r in read_table(spark, folder, "airports").collect()]
    flights_max = read_table(spark, folder, "flights").agg({"flight_id": "max"}).first()[0]
    records, bad = M.feed(payloads)
    return dict(payloads=payloads, airlines=airlines, airports=airports, flights_max=flights_max,
                records=records, bad=bad)


def test_scan_matches_json_parser(spark, folder, inputs, tmp_path):
    out = str(tmp_path / "scan")
    got = {(r.payload_id, r.pos): dict(r.record) for r in jobs.feed_records(spark, folder, out=out).collect()}
    rejected = StoredTable(spark, "rejected_payloads", out).read()
    assert sorted(r.payload_id for r in rejected.collect()) == sorted(inputs["bad"])
    want = {(pid, pos): rec for pid, pos, _l, rec in inputs["records"]}
    assert got.keys() == want.keys()
    mismatched = [k for k in want if got[k] != want[k]]
    assert mismatched == []


def test_bad_payloads(spark, folder, inputs):
    got = sorted(r.payload_id for r in jobs.feed_rejections(spark, folder).filter("rule = 'payload'")
                 .collect())
    assert got == sorted(inputs["bad"])


def test_normalized_records(spark, folder, inputs):
    got = {(r.payload_id, r.pos): r.asDict() for r in jobs.normalized_records(spark, folder).collect()}
    for pid, pos, _l, rec in inputs["records"]:
        want = M.normalize(rec)
        row = got[(pid, pos)]
        for k, v in want.items():
            have = row[k]
            if k.startswith("scheduled"):
                have = have.replace(tzinfo=M.UTC)
            assert have == v, (pid, pos, k, have, v)


def test_parse_timestamps(spark, folder):
    rows = jobs.time_texts(spark, folder).collect()
    assert len({r.value for r in rows}) == len(rows)
    for r in rows:
        want = M.parse_iso(r.value)
        have = r.parsed.replace(tzinfo=M.UTC) if r.parsed else None
        assert have == want, (r.value, have, want)


def test_surrogate_keys_gapless_in_feed_order(spark, folder, inputs):
    got = {(r.payload_id, r.pos): r.flight_id for r in jobs.feed_flight_ids(spark, folder).collect()}
    want = {(pid, pos): inputs["flights_max"] + k + 1
            for k, (pid, pos, _l, _r) in enumerate(inputs["records"])}
    assert got == want


def test_first_wins_per_code(spark, folder, inputs):
    got = {r.airline_code: (r.payload_id, r.pos, r.airline_name)
           for r in jobs.first_airline_records(spark, folder).collect()}
    want = {}
    for pid, pos, _l, rec in inputs["records"]:
        n = M.normalize(rec)
        want.setdefault(n["airline_code"], (pid, pos, n["airline_name"]))
    assert got == want


def test_feed_ingest_matches_sequential_load(spark, folder, inputs):
    flights, quarantine = M.ingest(inputs["records"], inputs["airlines"], inputs["airports"],
                                   inputs["flights_max"])
    got = sorted((r.flight_id, r.payload_id, r.pos, r.airline_id, r.departure_airport_id,
                  r.arrival_airport_id) for r in jobs.ingest_feed(spark, folder).collect())
    want = sorted((f["flight_id"], f["payload_id"], f["pos"], f["airline_id"],
                   f["departure_airport_id"], f["arrival_airport_id"]) for f in flights)
    assert got == want
    q = sorted((r.payload_id, r.pos, r.rule, r.column_name)
               for r in jobs.feed_rejections(spark, folder).filter("rule != 'payload'").collect())
    assert q == sorted(quarantine)


def test_feed_ingest_with_constant_keys(spark, folder, inputs):
    flights, _quarantine = M.ingest(inputs["records"], inputs["airlines"], inputs["airports"],
                                    inputs["flights_max"])
    got = sorted((r.flight_id, r.payload_id, r.pos, r.airline_id, r.aircraft_id, r.departure_airport_id,
                  r.arrival_airport_id) for r in jobs.ingest_feed_constant_keys(spark, folder).collect())
    want = sorted((f["flight_id"], f["payload_id"], f["pos"], 1, 1, 1, 2) for f in flights)
    assert got == want


def test_rejection_summary(spark, folder, inputs):
    flights, quarantine = M.ingest(inputs["records"], inputs["airlines"], inputs["airports"],
                                   inputs["flights_max"])
    got = {r.outcome: r.total for r in jobs.feed_outcomes(spark, folder).collect()}
    want = {o: len({(p, s) for p, s, r, _c in quarantine if r == o})
            for o in ("not_null", "length", "different_airports", "departure_before_arrival")}
    want.update(accepted=len(flights), payload=len(inputs["bad"]))
    assert got == want


def test_validated_load_matches_sequential_batches(spark, folder, inputs):
    want = M.validated(inputs["payloads"], inputs["airlines"], inputs["airports"], inputs["flights_max"])
    got = {r.payload_id: (r.accepted, r.records, r.bad_records)
           for r in jobs.load_payloads_whole(spark, folder).collect()}
    assert got == want


def test_validated_load_stop_at_first_matches_sequential_batches(spark, folder, inputs, tmp_path):
    want, flights = M.validated_stop_at_first(inputs["payloads"], inputs["airlines"], inputs["airports"],
                                              inputs["flights_max"])
    out = str(tmp_path / "load")
    got = {r.payload_id: (r.status, r.records, r.bad_records)
           for r in jobs.load_payloads_until_reject(spark, folder, out=out).collect()}
    assert got == want
    loaded = StoredTable(spark, "feed_flights", out).read()
    got_flights = sorted((r.flight_id, r.payload_id, r.pos, r.airline_id, r.departure_airport_id,
                          r.arrival_airport_id) for r in loaded.collect())
    want_flights = sorted((f["flight_id"], f["payload_id"], f["pos"], f["airline_id"],
                           f["departure_airport_id"], f["arrival_airport_id"]) for f in flights)
    assert got_flights == want_flights
