"""Ready-to-run jobs over a lake folder holding one Parquet table per name.

Each function takes the session and the folder and returns a DataFrame; jobs
that write tables put them in a fresh run folder under the session's shared
lake root (see ``flightlake.session``).  The batch clock defaults to
2024-03-15T12:00:00Z so that runs are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.codes import pad_fixed
from flightlake.functions.timestamps import with_instants
from flightlake.operators import keys as K
from flightlake.operators.normalize import (NORMALIZED_COLUMNS, airline_candidates,
                                            airport_candidates, distinct_time_texts,
                                            flight_candidates, normalize_records)
from flightlake.operators.sequence import max_id, ranked
from flightlake.plans.daily_load import load_days, load_history
from flightlake.plans.delay_forecast import forecast_delays
from flightlake.plans.dimension_history import dimension_history
from flightlake.plans.feed_load import FLIGHT_OUTPUT, plan_feed_load, rejection_summary
from flightlake.operators import lookups as L
from flightlake.operators import validate as V
from flightlake.plans.feed_load import write_feed_load
from flightlake.plans.flight_mart import write_flight_mart
from flightlake.plans.history_repair import missing_entries
from flightlake.plans.peak_hours import peak_hours
from flightlake.plans.punctuality import punctuality
from flightlake.plans.restorable import write_restorable
from flightlake.plans.status import plan_status_updates
from flightlake.plans.timetable import dated_flights, entries_set_aside
from flightlake.plans.validated_load import plan_validated_load
from flightlake.operators.changes import history_columns, update_with_timestamp
from flightlake.session import as_instant, new_run_dir
from flightlake.sources.catalog import create_tables, first_load
from flightlake.sources.zone import clustered_write, read_parquet
from flightlake.spec import AIRPORTS, FLIGHTS, OPERATIONAL, SPECS
from flightlake.store import StoredTable
from flightlake.tables import table_path
from flightlake.sources.feed import FEED_ORDER, classify_payloads, scan_records, spread
from flightlake.tables import read_table

FEED_TABLES = ("airlines", "airports", "aircraft_types", "aircrafts", "flights")

#: What the four dimension tables have besides their keys, in the order of the merged report.
DIMENSION_COLUMNS = ("airline_name", "airport_name", "iata_code", "icao_code", "city", "country", "headquarters",
                     "founded_year", "model_name", "manufacturer", "capacity", "max_range_km", "cruise_speed_kmh",
                     "length_m", "wingspan_m", "height_m", "mtow_kg", "engine_count", "engine_type",
                     "registration_number", "aircraft_type_id", "airline_id", "status", "created_at", "updated_at")

#: The four dimension tables and the tables of their corrections.
DIMENSION_UPDATES = {"airlines": "airline_updates", "airports": "airport_updates",
                     "aircraft_types": "aircraft_type_updates", "aircrafts": "aircraft_updates"}


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_payloads")


def _normalized(spark: SparkSession, folder: str, now: dt.datetime) -> DataFrame:
    return normalize_records(scan_records(_payloads(spark, folder)), now)


def feed_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per record of every good payload; the ids of the others go to the table ``rejected_payloads``."""
    rejected = classify_payloads(spread(_payloads(spark, folder))).where("not good").select("payload_id")
    StoredTable(spark, "rejected_payloads", out or new_run_dir(spark, label="feed-scan")).append(rejected, 0)
    return scan_records(_payloads(spark, folder)).select("payload_id", "pos", "record")


def normalized_records(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The eight loader fields of every good record, defaults and parsing applied."""
    return _normalized(spark, folder, as_instant(now)).select(*NORMALIZED_COLUMNS)


def time_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct departure or arrival time text of the feed and the instant it denotes."""
    texts = distinct_time_texts(scan_records(_payloads(spark, folder)))
    return with_instants(texts, {"parsed": F.col("value")}, keep=["value"])


def airline_rows(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The candidate airline row of every good record."""
    rows = airline_candidates(_normalized(spark, folder, as_instant(now)), as_instant(now))
    return rows.drop("landed_at")


def airport_rows(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Two candidate airport rows per good record, departure first."""
    rows = airport_candidates(_normalized(spark, folder, as_instant(now)), as_instant(now))
    return rows.drop("landed_at")


def flight_rows(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The flight each good record would append, with the loader's constant keys."""
    rows = flight_candidates(_normalized(spark, folder, as_instant(now)), as_instant(now))
    return rows.drop("landed_at")


def first_airline_records(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """For each exact airline code of the feed, its earliest record and airline name."""
    return K.dedup_first_wins(_normalized(spark, folder, as_instant(now)))


def feed_flight_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A new flight id for every good record: gapless, in feed order, after the stored maximum."""
    records = scan_records(_payloads(spark, folder)).select(*FEED_ORDER)
    start = max_id(read_table(spark, folder, "flights"), "flight_id")
    return ranked(records, list(FEED_ORDER), "flight_id", start).select("payload_id", "pos", "flight_id")


def airline_code_exists(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Whether the airlines table already holds each airline code of the feed."""
    return K.key_exists(_normalized(spark, folder, as_instant(now)), "airline_code",
                        read_table(spark, folder, "airlines"), "iata_code")


def _appended(spark: SparkSession, folder: str, name: str, rows: DataFrame, root: str) -> DataFrame:
    """Appends ``rows`` to the stored table ``name`` as a batch under ``root`` and reads them back."""
    StoredTable(spark, name, root, table_path(folder, name)).append(rows, 0)
    return StoredTable(spark, name, root).read()


def new_arrival_airports(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Appends the airports that the feed's arrival codes add to the stored ones, first record winning."""
    now = as_instant(now)
    slots = airport_candidates(_normalized(spark, folder, now), now).filter(F.col("slot") == 1)
    target = read_table(spark, folder, "airports")
    added = K.insert_if_absent(target, slots, "iata_code", "airport_id", list(FEED_ORDER),
                               columns=AIRPORTS.columns, pads={"icao_code": 4})
    return _appended(spark, folder, "airports", added, out or new_run_dir(spark, label="arrival-airports"))


def grow_airlines_airports(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Appends the airlines and airports that the feed records add, keyed on IATA code."""
    now = as_instant(now)
    normalized = _normalized(spark, folder, now)
    airlines = read_table(spark, folder, "airlines")
    airports = read_table(spark, folder, "airports")
    new_airlines = K.insert_if_absent(airlines, airline_candidates(normalized, now), "iata_code",
                                      "airline_id", list(FEED_ORDER), pads={"icao_code": 3})
    new_airports = K.insert_if_absent(airports, airport_candidates(normalized, now), "iata_code",
                                      "airport_id", list(FEED_ORDER) + ["slot"], pads={"icao_code": 4})
    root = out or new_run_dir(spark, label="airlines-airports")
    new_airlines = _appended(spark, folder, "airlines", new_airlines, root)
    new_airports = _appended(spark, folder, "airports", new_airports, root)
    return (new_airlines.select(F.lit("airline").alias("entity"), F.col("airline_id").alias("new_id"),
                                "iata_code", "icao_code", F.col("airline_name").alias("name"))
            .unionByName(new_airports.select(F.lit("airport").alias("entity"),
                                             F.col("airport_id").alias("new_id"), "iata_code",
                                             "icao_code", F.col("airport_name").alias("name"))))


def seeded_airlines(spark: SparkSession, folder: str, now=None) -> DataFrame:
    return K.seed_airlines(read_table(spark, folder, "airlines"), as_instant(now))


def seeded_aircraft_types(spark: SparkSession, folder: str, now=None) -> DataFrame:
    return K.seed_aircraft_types(read_table(spark, folder, "aircraft_types"), as_instant(now))


def seeded_aircrafts(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """The aircrafts after seeding; a seed whose id is taken is reported in the table ``seed_clashes``."""
    seeded, clashes = K.seed_aircrafts(read_table(spark, folder, "aircrafts"), as_instant(now))
    StoredTable(spark, "seed_clashes", out or new_run_dir(spark, label="seed-aircrafts")).append(clashes, 0)
    return seeded


def seeded_airports(spark: SparkSession, folder: str, now=None) -> DataFrame:
    return K.seed_airports(read_table(spark, folder, "airports"), as_instant(now))


def feed_flight_keys(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Each good record's airline and airport ids, looked up by code (null when unknown)."""
    resolved = K.resolve_codes(_normalized(spark, folder, as_instant(now)),
                               read_table(spark, folder, "airlines"),
                               read_table(spark, folder, "airports"))
    return resolved.select("payload_id", "pos", "airline_id", "departure_airport_id",
                           "arrival_airport_id")


def padded_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The blank-padded form of every stored fixed-width code (null when too long)."""
    parts = []
    for table, id_col, cols in (("airlines", "airline_id", (("iata_code", 2), ("icao_code", 3))),
                                ("airports", "airport_id", (("iata_code", 3), ("icao_code", 4)))):
        df = read_table(spark, folder, table)
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               pad_fixed(F.col(c), w).alias("padded"))
                                      for c, w in cols]))
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                               stacked.alias("p")).select("table_name", "row_id", "p.*"))
    return parts[0].unionByName(parts[1])


def _feed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in FEED_TABLES}


def feed_load(spark: SparkSession, folder: str, now=None):
    """Plans the feed load over the folder's payloads and stored tables."""
    return plan_feed_load(_payloads(spark, folder), _feed_tables(spark, folder), as_instant(now))


def loaded_flights(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The flights the whole feed load appends, with resolved keys."""
    return feed_load(spark, folder, now).flights.select(*FLIGHT_OUTPUT)


def feed_rejections(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Writes the quarantine table, every record and payload that the feed load rejects with each rule it breaks."""
    table = StoredTable(spark, "feed_quarantine", out or new_run_dir(spark, label="feed-quarantine"))
    table.append(feed_load(spark, folder, now).quarantine, 0)
    return table.read()


def feed_outcomes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Counts of the feed load's outcomes."""
    return rejection_summary(feed_load(spark, folder, now))




# Validation of the stored operational tables.

def _operational(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, folder, s.name) for s in OPERATIONAL}


def not_null_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.not_null_violations(_operational(spark, folder))


def primary_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.primary_key_violations(_operational(spark, folder))


def unique_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.unique_violations(_operational(spark, folder))


def foreign_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.foreign_key_violations(_operational(spark, folder))


def same_airport_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.same_airport_violations(_operational(spark, folder))


def time_order_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.time_order_violations(read_table(spark, folder, "flights"))


def date_range_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.date_range_violations(read_table(spark, folder, "flight_schedules"))


def length_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.length_violations(_operational(spark, folder))


def type_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.type_violations(_operational(spark, folder))


def rule_audit_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The full rule audit, written as a Parquet report and read back."""
    out = out or new_run_dir(spark, label="rule-audit")
    V.rule_audit(_operational(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def refused_on_restore(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the rows that the database would take back with all its rules on; returns the rules that others break."""
    return write_restorable(spark, _operational(spark, folder), out or new_run_dir(spark, label="restorable"))


# Lookups.

def flights_of(spark: SparkSession, folder: str, airline_ids=(3,), statuses=("delayed", "cancelled")) -> DataFrame:
    return L.flights_by_attribute(read_table(spark, folder, "flights"), airline_id=airline_ids,
                                  status=statuses)


def flights_departing(spark: SparkSession, folder: str, start="2025-03-01T00:00:00Z",
                      end="2025-03-08T00:00:00Z") -> DataFrame:
    return L.flights_by_departure_range(read_table(spark, folder, "flights"), as_instant(start),
                                        as_instant(end))


def airports_in(spark: SparkSession, folder: str, cities=(), countries=("Norland", "Unknown")) -> DataFrame:
    return L.airports_by_location(read_table(spark, folder, "airports"), cities, countries)


def history_window(spark: SparkSession, folder: str, start="2025-03-01T00:00:00Z",
                   end="2025-03-08T00:00:00Z") -> DataFrame:
    return L.status_history_lookup(read_table(spark, folder, "flight_status_history"),
                                   start=as_instant(start), end=as_instant(end))


def statuses_as_of(spark: SparkSession, folder: str, t="2025-04-01T00:00:00Z") -> DataFrame:
    return L.flight_status_as_of(read_table(spark, folder, "flight_status_history"), as_instant(t))


def reloaded_flight_copies(spark: SparkSession, folder: str) -> DataFrame:
    return L.reloaded_flights(read_table(spark, folder, "flights"))


def schedules_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The timetable read back with the schema stored in its files."""
    return read_parquet(spark, table_path(folder, "flight_schedules"))


def clustered_flights(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flights rewritten into departure-ordered files, read back."""
    out = out or new_run_dir(spark, label="flights-clustered")
    clustered_write(read_table(spark, folder, "flights"), out, "scheduled_departure")
    return spark.read.parquet(out)


# Status updates.

def _status_inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "flights"), read_table(spark, folder, "flight_status_history"),
            read_table(spark, folder, "status_updates"))


def status_run_summary(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Applies every status update: writes the updated flights to a new location, appends the
    history rows, and returns per flight the old and new status and the changes logged."""
    now = as_instant(now)
    flights, history, updates = _status_inputs(spark, folder)
    run = plan_status_updates(flights, history, updates, now)
    root = out or new_run_dir(spark, label="status-run")
    run.flights.write.mode("overwrite").parquet(f"{root}/flights")
    StoredTable(spark, "flight_status_history", root, table_path(folder, "flight_status_history")).append(
        history_columns(run.history), 0)
    return run.summary


def flights_after_updates(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """The whole flights table after the status updates, written to a new location and read back."""
    now = as_instant(now)
    flights, _history, updates = _status_inputs(spark, folder)
    updated = update_with_timestamp(flights, FLIGHTS, updates.dropDuplicates(["seq"]), ["status"], now)
    out = out or new_run_dir(spark, label="flights-updated")
    updated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dimensions_after_updates(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Airlines, airports, aircraft types and aircrafts after their corrections, each written to a new location.

    Returns the rows of all four tables; a column that a table lacks is null there.
    """
    now = as_instant(now)
    root = out or new_run_dir(spark, label="dimensions-updated")
    parts = []
    for name, updates in DIMENSION_UPDATES.items():
        spec, stored = SPECS[name], read_table(spark, folder, name)
        changed = [c for c in stored.columns if c not in (spec.primary_key, "created_at", "updated_at")]
        update_with_timestamp(stored, spec, read_table(spark, folder, updates), changed, now).write.parquet(
            f"{root}/{spec.name}")
        parts.append(spark.read.parquet(f"{root}/{spec.name}").select(
            F.lit(spec.name).alias("table_name"), F.col(spec.primary_key).alias("row_id"), *changed,
            "created_at", "updated_at"))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    return merged.select("table_name", "row_id", *DIMENSION_COLUMNS)


def dimension_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each airline, airport, aircraft type and aircraft, with the time it held."""
    return dimension_history(
        {name: (read_table(spark, folder, name), read_table(spark, folder, updates))
         for name, updates in DIMENSION_UPDATES.items()},
        [c for c in DIMENSION_COLUMNS if c not in ("created_at", "updated_at")])


def status_changes(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """The history rows the status updates log, appended to the history table."""
    now = as_instant(now)
    flights, history, updates = _status_inputs(spark, folder)
    run = plan_status_updates(flights, history, updates, now)
    root = out or new_run_dir(spark, label="status-log")
    table = StoredTable(spark, "flight_status_history", root)
    table.append(history_columns(run.history), 0)
    return table.read()


def status_log_repaired(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Appends the entries that the status log lacks and returns them."""
    missing = missing_entries(read_table(spark, folder, "flights"), read_table(spark, folder, "flight_status_history"),
                              as_instant(now))
    return _appended(spark, folder, "flight_status_history", missing, out or new_run_dir(spark, label="status-repair"))


# Reports and marts.

def flight_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every flight with its airline, airports and aircraft spelled out, written by departure date and read back."""
    return write_flight_mart(_feed_tables(spark, folder), out or f"{new_run_dir(spark, label='mart')}/flight_mart")


def flights_of_timetable(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The timetable's dated flights; entries that cannot be used go to the table ``timetable_set_aside``."""
    schedules = read_table(spark, folder, "flight_schedules")
    aside = StoredTable(spark, "timetable_set_aside", out or new_run_dir(spark, label="timetable"))
    aside.append(entries_set_aside(schedules), 0)
    return dated_flights(schedules, read_table(spark, folder, "flights"))


def punctuality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly flights, cancellations and delays of each airline at each departure airport."""
    return punctuality(read_table(spark, folder, "flights"))


def peak_hours_of_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of every day at each airport, departures and arrivals together."""
    return peak_hours(read_table(spark, folder, "flights"))


def delays_forecast(spark: SparkSession, folder: str, since="2025-05-01T00:00:00Z") -> DataFrame:
    """The departure delay to expect of each flight scheduled from ``since`` on."""
    return forecast_delays(read_table(spark, folder, "flights"), as_instant(since))


def operational_namespace(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Creates the seven tables in a namespace of the catalog (by default one of a new name) and loads them."""
    location = new_run_dir(spark, label="namespace")
    namespace = namespace or location.rpartition("/")[2].replace("-", "_")
    create_tables(spark, namespace, location)
    return first_load(spark, namespace, _operational(spark, folder))


# Feed loads that write.

def _stored_tables(spark: SparkSession, folder: str, root: str) -> dict[str, StoredTable]:
    tables = {n: StoredTable(spark, n, root, table_path(folder, n)) for n in FEED_TABLES}
    tables.update({n: StoredTable(spark, n, root) for n in ("feed_flights", "feed_quarantine", "seed_clashes")})
    return tables


def ingest_feed(spark: SparkSession, folder: str, now=None, out: str | None = None,
                keys: str = "resolved") -> DataFrame:
    """Loads the whole feed onto the stored tables (as one appended batch) and returns
    the flights appended, read back from where they were written."""
    now = as_instant(now)
    root = out or new_run_dir(spark, label="feed-load")
    tables = _stored_tables(spark, folder, root)
    write_feed_load(plan_feed_load(_payloads(spark, folder), _feed_tables(spark, folder), now, keys=keys),
                    tables, 0)
    return tables["feed_flights"].read().select(*FLIGHT_OUTPUT)


def ingest_feed_constant_keys(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """The whole feed load with the loader's constant flight keys (airline 1, aircraft 1,
    route 1 to 2) instead of the keys looked up by code; airlines and airports still grow."""
    return ingest_feed(spark, folder, now, out, keys="constant")


def ingest_feed_by_day(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Loads the feed as one commit per day and returns, for every load and table, what it added and what it shows."""
    tables = _stored_tables(spark, folder, out or new_run_dir(spark, label="daily-loads"))
    load_days(_payloads(spark, folder), tables, as_instant(now))
    return load_history(spark, tables)


def load_payloads_whole(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Loads each payload all-or-nothing; writes the accepted ones and returns one outcome per payload."""
    now = as_instant(now)
    result = plan_validated_load(_payloads(spark, folder), _feed_tables(spark, folder), now)
    root = out or new_run_dir(spark, label="validated-load")
    write_feed_load(result.load, _stored_tables(spark, folder, root), 0)
    return result.outcome


def load_payloads_until_reject(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Loads payloads all-or-nothing in landed order and stops at the first rejected one;
    writes the payloads loaded before it and returns each payload's status."""
    now = as_instant(now)
    result = plan_validated_load(_payloads(spark, folder), _feed_tables(spark, folder), now,
                                 stop_at_first=True)
    root = out or new_run_dir(spark, label="validated-load-stop")
    write_feed_load(result.load, _stored_tables(spark, folder, root), 0)
    return result.outcome


def append_feed_twice(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Appends the feed's flight rows to the stored flights twice; returns the 2n appended rows."""
    now = as_instant(now)
    root = out or new_run_dir(spark, label="append-flights")
    flights = StoredTable(spark, "flights", root, table_path(folder, "flights"))
    normalized = _normalized(spark, folder, now)
    candidates = flight_candidates(normalized, now).select("landed_at", "payload_id", "pos", *[
        c for c in FLIGHTS.columns if c != "flight_id"])
    for copy in (1, 2):
        start = max_id(flights.read(), "flight_id")
        numbered = ranked(candidates, list(FEED_ORDER), "flight_id", start)
        flights.append(numbered.select(*FLIGHTS.columns), copy)
    appended = flights.read().join(read_table(spark, folder, "flights").select("flight_id"),
                                   "flight_id", "left_anti")
    first_new = max_id(read_table(spark, folder, "flights"), "flight_id")
    n = candidates.count()
    return appended.select(
        "flight_id",
        F.when(F.col("flight_id") <= F.lit(first_new + n), 1).otherwise(2).cast("int").alias("copy"),
        "flight_number", "scheduled_departure", "scheduled_arrival", "status")
