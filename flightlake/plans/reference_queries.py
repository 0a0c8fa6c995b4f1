"""Plain SQL statements of what several jobs in ``flightlake.plans.jobs`` return.

Each constant is a standalone query over the stored tables registered as
views under their own names (written for DuckDB).  They state the results
independently of the Spark plans and serve as test oracles; the batch clock
is the jobs' default, 2024-03-15T12:00:00Z.
"""

from __future__ import annotations

NOW = "TIMESTAMPTZ '2024-03-15 12:00:00+00'"
REMARK = "Автоматическое обновление статуса"

# Required columns per table (primary keys excluded), with the table's key.
_REQUIRED = {
    "airlines": ("airline_id", ["airline_name", "iata_code", "icao_code", "country"]),
    "aircraft_types": ("aircraft_type_id", ["model_name", "manufacturer", "capacity", "max_range_km",
                                            "cruise_speed_kmh", "length_m", "wingspan_m", "height_m",
                                            "mtow_kg", "engine_count", "engine_type"]),
    "aircrafts": ("aircraft_id", ["registration_number", "aircraft_type_id", "airline_id", "status"]),
    "airports": ("airport_id", ["airport_name", "iata_code", "icao_code", "city", "country"]),
    "flights": ("flight_id", ["flight_number", "airline_id", "aircraft_id", "departure_airport_id",
                              "arrival_airport_id", "scheduled_departure", "scheduled_arrival", "status"]),
    "flight_schedules": ("schedule_id", ["airline_id", "flight_number", "departure_airport_id",
                                         "arrival_airport_id", "scheduled_departure_time",
                                         "scheduled_arrival_time", "days_of_operation", "effective_from",
                                         "effective_until"]),
    "flight_status_history": ("status_history_id", ["flight_id", "status", "status_time"]),
}

# Declared text widths: (table, key, column, width).
_WIDTHS = [
    ("airlines", "airline_id", "airline_name", 100), ("airlines", "airline_id", "iata_code", 2),
    ("airlines", "airline_id", "icao_code", 3), ("airlines", "airline_id", "country", 50),
    ("airlines", "airline_id", "headquarters", 100),
    ("aircraft_types", "aircraft_type_id", "model_name", 100),
    ("aircraft_types", "aircraft_type_id", "manufacturer", 100),
    ("aircraft_types", "aircraft_type_id", "engine_type", 50),
    ("aircrafts", "aircraft_id", "registration_number", 20), ("aircrafts", "aircraft_id", "status", 50),
    ("airports", "airport_id", "airport_name", 100), ("airports", "airport_id", "iata_code", 3),
    ("airports", "airport_id", "icao_code", 4), ("airports", "airport_id", "city", 100),
    ("airports", "airport_id", "country", 100),
    ("flights", "flight_id", "flight_number", 10), ("flights", "flight_id", "status", 127),
    ("flight_schedules", "schedule_id", "flight_number", 10),
    ("flight_schedules", "schedule_id", "days_of_operation", 7),
    ("flight_status_history", "status_history_id", "status", 127),
]

# References: (child, key, column, parent, parent key).
_REFERENCES = [
    ("aircrafts", "aircraft_id", "aircraft_type_id", "aircraft_types", "aircraft_type_id"),
    ("aircrafts", "aircraft_id", "airline_id", "airlines", "airline_id"),
    ("flights", "flight_id", "airline_id", "airlines", "airline_id"),
    ("flights", "flight_id", "aircraft_id", "aircrafts", "aircraft_id"),
    ("flights", "flight_id", "departure_airport_id", "airports", "airport_id"),
    ("flights", "flight_id", "arrival_airport_id", "airports", "airport_id"),
    ("flight_schedules", "schedule_id", "airline_id", "airlines", "airline_id"),
    ("flight_schedules", "schedule_id", "departure_airport_id", "airports", "airport_id"),
    ("flight_schedules", "schedule_id", "arrival_airport_id", "airports", "airport_id"),
    ("flight_status_history", "status_history_id", "flight_id", "flights", "flight_id"),
]

# Unique codes: (table, key, column, trailing blanks ignored?).
_UNIQUE = [
    ("airlines", "airline_id", "iata_code", True), ("airlines", "airline_id", "icao_code", True),
    ("airports", "airport_id", "iata_code", True), ("airports", "airport_id", "icao_code", True),
    ("aircrafts", "aircraft_id", "registration_number", False),
]

NOT_NULL_VIOLATIONS = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_key FROM {t} WHERE {c} IS NULL"
    for t, (k, cols) in _REQUIRED.items() for c in cols)

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, count(*) AS copies FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, (k, _cols) in _REQUIRED.items())


def _cmp(expr: str, fixed: bool) -> str:
    return f"rtrim({expr})" if fixed else expr


UNIQUE_VIOLATIONS = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, a.{k} AS row_key FROM {t} a "
    f"WHERE a.{c} IS NOT NULL AND EXISTS (SELECT 1 FROM {t} b WHERE {_cmp('b.' + c, f)} = "
    f"{_cmp('a.' + c, f)} AND b.{k} <> a.{k})"
    for t, k, c, f in _UNIQUE)

FOREIGN_KEY_VIOLATIONS = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, x.{k} AS row_key, x.{c} AS missing_id "
    f"FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{c})"
    for t, k, c, p, pk in _REFERENCES)

SAME_AIRPORT_VIOLATIONS = """
SELECT DISTINCT 'flights' AS table_name, flight_id AS row_key FROM flights
WHERE departure_airport_id = arrival_airport_id
UNION
SELECT DISTINCT 'flight_schedules', schedule_id FROM flight_schedules
WHERE departure_airport_id = arrival_airport_id
"""

TIME_ORDER_VIOLATIONS = """
SELECT DISTINCT flight_id, scheduled_departure, scheduled_arrival FROM flights
WHERE scheduled_departure > scheduled_arrival
"""

DATE_RANGE_VIOLATIONS = """
SELECT DISTINCT schedule_id, effective_from, effective_until FROM flight_schedules
WHERE effective_from > effective_until
"""

LENGTH_VIOLATIONS = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length(rtrim({c})) > {w}"
    for t, k, c, w in _WIDTHS)

_TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"
TYPE_VIOLATIONS = "\nUNION\n".join(
    [f"SELECT 'flight_schedules' AS table_name, '{c}' AS column_name, schedule_id AS row_key, "
     f"{c} AS value FROM flight_schedules WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{_TIME_OF_DAY}')"
     for c in ("scheduled_departure_time", "scheduled_arrival_time")]
    + [f"SELECT 'aircraft_types', '{c}', aircraft_type_id, CAST({c} AS VARCHAR) FROM aircraft_types "
       f"WHERE {c} IS NOT NULL AND NOT abs(round({c}, 2)) < 10000"
       for c in ("length_m", "wingspan_m", "height_m")])

RULE_AUDIT = f"""
SELECT DISTINCT * FROM (
  SELECT table_name, 'not_null' AS rule, column_name, row_key FROM ({NOT_NULL_VIOLATIONS})
  UNION ALL SELECT table_name, 'primary_key', CASE table_name
      {' '.join(f"WHEN '{t}' THEN '{k}'" for t, (k, _c) in _REQUIRED.items())} END, row_key
    FROM ({PRIMARY_KEY_VIOLATIONS})
  UNION ALL SELECT table_name, 'unique', column_name, row_key FROM ({UNIQUE_VIOLATIONS})
  UNION ALL SELECT table_name, 'foreign_key', column_name, row_key FROM ({FOREIGN_KEY_VIOLATIONS})
  UNION ALL SELECT table_name, 'different_airports', NULL, row_key FROM ({SAME_AIRPORT_VIOLATIONS})
  UNION ALL SELECT 'flights', 'departure_before_arrival', NULL, flight_id FROM ({TIME_ORDER_VIOLATIONS})
  UNION ALL SELECT 'flight_schedules', 'valid_date_range', NULL, schedule_id FROM ({DATE_RANGE_VIOLATIONS})
  UNION ALL SELECT table_name, 'length', column_name, row_key FROM ({LENGTH_VIOLATIONS})
  UNION ALL SELECT table_name, 'type', column_name, row_key FROM ({TYPE_VIOLATIONS})
)
"""

FLIGHTS_OF_AIRLINE_3_DELAYED_OR_CANCELLED = """
SELECT * FROM flights WHERE airline_id IN (3) AND status IN ('delayed', 'cancelled')
"""

FLIGHTS_DEPARTING_FIRST_MARCH_WEEK = """
SELECT * FROM flights WHERE scheduled_departure >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND scheduled_departure < TIMESTAMPTZ '2025-03-08 00:00:00+00'
"""

AIRPORTS_IN_NORLAND_OR_UNKNOWN = """
SELECT * FROM airports WHERE country IN ('Norland', 'Unknown')
"""

HISTORY_FIRST_MARCH_WEEK = """
SELECT * FROM flight_status_history WHERE status_time >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND status_time < TIMESTAMPTZ '2025-03-08 00:00:00+00'
ORDER BY flight_id, status_time, status_history_id
"""

STATUS_AS_OF_APRIL_FIRST = """
SELECT flight_id, status, status_time, status_history_id FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id
                               ORDER BY status_time DESC, status_history_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM flight_status_history
        WHERE status_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00'))
WHERE rn = 1
"""

RELOADED_FLIGHT_COPIES = """
SELECT flight_id, kept_flight_id, flight_number, scheduled_departure FROM (
  SELECT flight_id, flight_number, scheduled_departure,
         min(flight_id) OVER (PARTITION BY flight_number, scheduled_departure) AS kept_flight_id
  FROM flights)
WHERE flight_id <> kept_flight_id
"""

STORED_SCHEDULES = "SELECT * FROM flight_schedules"

PADDED_CODES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS row_id, '{c}' AS column_name, "
    f"CASE WHEN length(rtrim({c})) <= {w} THEN rpad(rtrim({c}), {w}, ' ') END AS padded FROM {t}"
    for t, k, c, w in [("airlines", "airline_id", "iata_code", 2), ("airlines", "airline_id", "icao_code", 3),
                       ("airports", "airport_id", "iata_code", 3), ("airports", "airport_id", "icao_code", 4)])

SEEDED_AIRLINES = f"""
SELECT * FROM airlines
UNION ALL
SELECT 1, 'Sample Airline', 'SA', 'SMP', 'Unknown', 'Unknown HQ', 2000, {NOW}, {NOW}
WHERE NOT EXISTS (SELECT 1 FROM airlines WHERE airline_id = 1)
"""

SEEDED_AIRCRAFT_TYPES = f"""
SELECT * FROM aircraft_types
UNION ALL
SELECT 1, 'Boeing 737', 'Boeing', 215, 5400, 850, 39.50, 34.30, 12.50, 78500, 2, 'Turbofan', {NOW}, {NOW}
WHERE NOT EXISTS (SELECT 1 FROM aircraft_types WHERE aircraft_type_id = 1)
"""

SEEDED_AIRCRAFTS = f"""
SELECT * FROM aircrafts
UNION ALL
SELECT 1, 'N4 321', 1, 1, 'active', {NOW}, {NOW}
WHERE NOT EXISTS (SELECT 1 FROM aircrafts WHERE registration_number = 'N4 321')
  AND NOT EXISTS (SELECT 1 FROM aircrafts WHERE aircraft_id = 1)
"""

SEEDED_AIRPORTS = f"""
SELECT * FROM airports
UNION ALL
SELECT * FROM (VALUES
  (1, 'Sheremetyevo Airport', 'SVO', 'SVO ', 'Moscow', 'Russia', {NOW}, {NOW}),
  (2, 'Pulkovo Airport', 'LED', 'LED ', 'Saint Petersburg', 'Russia', {NOW}, {NOW})) s
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_id = s.col0)
"""

_LAST_UPDATE = """
u AS (SELECT DISTINCT seq, flight_id, status, status_time FROM status_updates),
last AS (SELECT flight_id, arg_max_null(status, seq) AS status FROM u GROUP BY flight_id)
"""

FLIGHTS_AFTER_UPDATES = f"""
WITH {_LAST_UPDATE}
SELECT f.flight_id, f.flight_number, f.airline_id, f.aircraft_id, f.departure_airport_id,
       f.arrival_airport_id, f.scheduled_departure, f.scheduled_arrival, f.actual_departure,
       f.actual_arrival,
       CASE WHEN l.flight_id IS NOT NULL THEN l.status ELSE f.status END AS status,
       f.created_at,
       CASE WHEN l.flight_id IS NOT NULL THEN {NOW} ELSE f.updated_at END AS updated_at
FROM flights f LEFT JOIN last l USING (flight_id)
"""

_STEPS = f"""
u AS (SELECT DISTINCT seq, flight_id, status, status_time FROM status_updates
      WHERE flight_id IN (SELECT flight_id FROM flights)),
s AS (SELECT u.*, f.status AS stored_status,
             CASE WHEN row_number() OVER w = 1 THEN f.status ELSE lag(u.status) OVER w END AS prev
      FROM u JOIN flights f USING (flight_id)
      WINDOW w AS (PARTITION BY u.flight_id ORDER BY u.seq)),
logged AS (
  SELECT (SELECT max(status_history_id) FROM flight_status_history)
           + row_number() OVER (ORDER BY seq) AS status_history_id,
         flight_id, status, coalesce(status_time, {NOW}) AS status_time,
         '{REMARK}' AS remarks, {NOW} AS created_at
  FROM s WHERE status IS NOT NULL AND prev IS NOT NULL AND status <> prev)
"""

STATUS_CHANGE_ROWS = f"WITH {_STEPS} SELECT * FROM logged"

STATUS_RUN_SUMMARY = f"""
WITH {_STEPS},
per_flight AS (SELECT flight_id, any_value(stored_status) AS old_status,
                      arg_max_null(status, seq) AS new_status FROM s GROUP BY flight_id),
changes AS (SELECT flight_id, count(*) AS changes FROM logged GROUP BY flight_id)
SELECT p.flight_id, p.old_status, p.new_status, CAST(coalesce(c.changes, 0) AS INTEGER) AS changes
FROM per_flight p LEFT JOIN changes c USING (flight_id)
"""
