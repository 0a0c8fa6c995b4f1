"""Jobs over whole stored tables compared with their plain SQL statements (run in DuckDB)."""

from __future__ import annotations

import pytest

from flightlake.plans import jobs
from flightlake.plans import reference_queries as Q
from tests.conftest import rows_of_spark, rows_of_sql

CASES = [
    (jobs.not_null_report, Q.NOT_NULL_VIOLATIONS),
    (jobs.primary_key_report, Q.PRIMARY_KEY_VIOLATIONS),
    (jobs.unique_report, Q.UNIQUE_VIOLATIONS),
    (jobs.foreign_key_report, Q.FOREIGN_KEY_VIOLATIONS),
    (jobs.same_airport_report, Q.SAME_AIRPORT_VIOLATIONS),
    (jobs.time_order_report, Q.TIME_ORDER_VIOLATIONS),
    (jobs.date_range_report, Q.DATE_RANGE_VIOLATIONS),
    (jobs.length_report, Q.LENGTH_VIOLATIONS),
    (jobs.type_report, Q.TYPE_VIOLATIONS),
    (jobs.rule_audit_report, Q.RULE_AUDIT),
    (jobs.flights_of, Q.FLIGHTS_OF_AIRLINE_3_DELAYED_OR_CANCELLED),
    (jobs.flights_departing, Q.FLIGHTS_DEPARTING_FIRST_MARCH_WEEK),
    (jobs.airports_in, Q.AIRPORTS_IN_NORLAND_OR_UNKNOWN),
    (jobs.history_window, Q.HISTORY_FIRST_MARCH_WEEK),
    (jobs.statuses_as_of, Q.STATUS_AS_OF_APRIL_FIRST),
    (jobs.reloaded_flight_copies, Q.RELOADED_FLIGHT_COPIES),
    (jobs.schedules_scan, Q.STORED_SCHEDULES),
    (jobs.padded_codes, Q.PADDED_CODES),
    (jobs.seeded_airlines, Q.SEEDED_AIRLINES),
    (jobs.seeded_aircraft_types, Q.SEEDED_AIRCRAFT_TYPES),
    (jobs.seeded_aircrafts, Q.SEEDED_AIRCRAFTS),
    (jobs.seeded_airports, Q.SEEDED_AIRPORTS),
    (jobs.flights_after_updates, Q.FLIGHTS_AFTER_UPDATES),
    (jobs.status_changes, Q.STATUS_CHANGE_ROWS),
    (jobs.status_run_summary, Q.STATUS_RUN_SUMMARY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql):
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(duck, sql)
    assert len(got) == len(want)
    assert got == want


def test_history_window_is_ordered(spark, folder):
    rows = jobs.history_window(spark, folder).collect()
    keys = [(r.flight_id, r.status_time, r.status_history_id) for r in rows]
    assert keys == sorted(keys)
