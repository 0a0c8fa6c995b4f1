"""Table specs of the airport model: schema plus the rules each table declares.

The operational database declares primary keys, unique codes, references,
checks, not-null columns, text widths and column types.  Spark's Parquet
tables enforce none of them, so the specs drive the validation jobs in
``flightlake.operators.validate`` and the typed writes in ``flightlake.store``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: str
    not_null: tuple[str, ...] = ()
    # (column, declared width, fixed width?) for VARCHAR(n) / CHAR(n) columns
    widths: tuple[tuple[str, int, bool], ...] = ()
    # (column, fixed width?) single-column unique keys
    unique: tuple[tuple[str, bool], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    time_of_day: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    # whether an update resets updated_at (the timetable has no such rule)
    stamps_on_update: bool = True
    audit_columns: tuple[str, ...] = field(default=("created_at", "updated_at"))

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S, I, TS, D = T.LongType(), T.StringType(), T.IntegerType(), T.TimestampType(), T.DateType()
DEC = T.DecimalType(6, 2)

AIRLINES = TableSpec(
    name="airlines",
    schema=_schema(("airline_id", L), ("airline_name", S), ("iata_code", S), ("icao_code", S),
                   ("country", S), ("headquarters", S), ("founded_year", I),
                   ("created_at", TS), ("updated_at", TS)),
    primary_key="airline_id",
    not_null=("airline_name", "iata_code", "icao_code", "country"),
    widths=(("airline_name", 100, False), ("iata_code", 2, True), ("icao_code", 3, True),
            ("country", 50, False), ("headquarters", 100, False)),
    unique=(("iata_code", True), ("icao_code", True)),
)

AIRCRAFT_TYPES = TableSpec(
    name="aircraft_types",
    schema=_schema(("aircraft_type_id", L), ("model_name", S), ("manufacturer", S), ("capacity", I),
                   ("max_range_km", I), ("cruise_speed_kmh", I), ("length_m", DEC),
                   ("wingspan_m", DEC), ("height_m", DEC), ("mtow_kg", I), ("engine_count", I),
                   ("engine_type", S), ("created_at", TS), ("updated_at", TS)),
    primary_key="aircraft_type_id",
    not_null=("model_name", "manufacturer", "capacity", "max_range_km", "cruise_speed_kmh",
              "length_m", "wingspan_m", "height_m", "mtow_kg", "engine_count", "engine_type"),
    widths=(("model_name", 100, False), ("manufacturer", 100, False), ("engine_type", 50, False)),
    decimals=("length_m", "wingspan_m", "height_m"),
)

AIRCRAFTS = TableSpec(
    name="aircrafts",
    schema=_schema(("aircraft_id", L), ("registration_number", S), ("aircraft_type_id", L),
                   ("airline_id", L), ("status", S), ("created_at", TS), ("updated_at", TS)),
    primary_key="aircraft_id",
    not_null=("registration_number", "aircraft_type_id", "airline_id", "status"),
    widths=(("registration_number", 20, False), ("status", 50, False)),
    unique=(("registration_number", False),),
    foreign_keys=(ForeignKey("aircraft_type_id", "aircraft_types", "aircraft_type_id"),
                  ForeignKey("airline_id", "airlines", "airline_id")),
)

AIRPORTS = TableSpec(
    name="airports",
    schema=_schema(("airport_id", L), ("airport_name", S), ("iata_code", S), ("icao_code", S),
                   ("city", S), ("country", S), ("created_at", TS), ("updated_at", TS)),
    primary_key="airport_id",
    not_null=("airport_name", "iata_code", "icao_code", "city", "country"),
    widths=(("airport_name", 100, False), ("iata_code", 3, True), ("icao_code", 4, True),
            ("city", 100, False), ("country", 100, False)),
    unique=(("iata_code", True), ("icao_code", True)),
)

FLIGHTS = TableSpec(
    name="flights",
    schema=_schema(("flight_id", L), ("flight_number", S), ("airline_id", L), ("aircraft_id", L),
                   ("departure_airport_id", L), ("arrival_airport_id", L),
                   ("scheduled_departure", TS), ("scheduled_arrival", TS),
                   ("actual_departure", TS), ("actual_arrival", TS), ("status", S),
                   ("created_at", TS), ("updated_at", TS)),
    primary_key="flight_id",
    not_null=("flight_number", "airline_id", "aircraft_id", "departure_airport_id",
              "arrival_airport_id", "scheduled_departure", "scheduled_arrival", "status"),
    widths=(("flight_number", 10, False), ("status", 127, False)),
    foreign_keys=(ForeignKey("airline_id", "airlines", "airline_id"),
                  ForeignKey("aircraft_id", "aircrafts", "aircraft_id"),
                  ForeignKey("departure_airport_id", "airports", "airport_id"),
                  ForeignKey("arrival_airport_id", "airports", "airport_id")),
)

FLIGHT_SCHEDULES = TableSpec(
    name="flight_schedules",
    schema=_schema(("schedule_id", L), ("airline_id", L), ("flight_number", S),
                   ("departure_airport_id", L), ("arrival_airport_id", L),
                   ("scheduled_departure_time", S), ("scheduled_arrival_time", S),
                   ("days_of_operation", S), ("effective_from", D), ("effective_until", D),
                   ("created_at", TS), ("updated_at", TS)),
    primary_key="schedule_id",
    not_null=("airline_id", "flight_number", "departure_airport_id", "arrival_airport_id",
              "scheduled_departure_time", "scheduled_arrival_time", "days_of_operation",
              "effective_from", "effective_until"),
    widths=(("flight_number", 10, False), ("days_of_operation", 7, False)),
    foreign_keys=(ForeignKey("airline_id", "airlines", "airline_id"),
                  ForeignKey("departure_airport_id", "airports", "airport_id"),
                  ForeignKey("arrival_airport_id", "airports", "airport_id")),
    time_of_day=("scheduled_departure_time", "scheduled_arrival_time"),
    stamps_on_update=False,
)

FLIGHT_STATUS_HISTORY = TableSpec(
    name="flight_status_history",
    schema=_schema(("status_history_id", L), ("flight_id", L), ("status", S),
                   ("status_time", TS), ("remarks", S), ("created_at", TS)),
    primary_key="status_history_id",
    not_null=("flight_id", "status", "status_time"),
    widths=(("status", 127, False),),
    foreign_keys=(ForeignKey("flight_id", "flights", "flight_id"),),
    stamps_on_update=False,
    audit_columns=("created_at",),
)

# The seven operational tables, parents before children.
OPERATIONAL = (AIRLINES, AIRCRAFT_TYPES, AIRCRAFTS, AIRPORTS, FLIGHTS, FLIGHT_SCHEDULES,
               FLIGHT_STATUS_HISTORY)
SPECS = {s.name: s for s in OPERATIONAL}

# Landed payloads and incoming status changes are inputs, not operational tables.
FEED_PAYLOADS_SCHEMA = _schema(("payload_id", L), ("source_file", S), ("landed_at", TS),
                               ("content_type", S), ("body", S))
STATUS_UPDATES_SCHEMA = _schema(("seq", L), ("flight_id", L), ("status", S),
                                ("status_time", TS), ("source", S), ("received_at", TS))


def spec(name: str) -> TableSpec:
    return SPECS[name]
