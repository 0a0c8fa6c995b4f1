"""Feed records to loader fields and to candidate dimension and fact rows.

A default applies only when a key is absent from the record; a JSON null
stays null.  Codes are cut to three characters (``UNK`` when absent, null or
empty) and times are parsed as ISO 8601, falling back to the batch clock with
its year replaced.  Candidate rows carry the batch clock in both audit stamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.codes import truncate_code
from flightlake.functions.timestamps import fallback_instant, with_instants

# Feed keys the loader reads, and the defaults it uses when a key is absent.
FLIGHT_NUMBER_KEY = "OD_FLIGHT_NUMBER"
AIRLINE_CODE_KEY = "OD_RAL_CODE"
AIRLINE_NAME_KEY = "OD_RAL_NAME_EN"
PLANE_CODE_KEY = "OD_RAC_CODE"
DEPARTURE_CODE_KEY = "OD_RAP_CODE_NEXT"
ARRIVAL_CODE_KEY = "OD_RAP_CODE_DESTINATION"
DEPARTURE_TIME_KEY = "OD_STD"
ARRIVAL_TIME_KEY = "OD_RAP_CODE_DESTINATION_STA"
DEFAULT_FLIGHT_NUMBER = "UNKNOWN"
DEFAULT_AIRLINE_NAME = "Unknown Airline"
FALLBACK_YEAR = 2025

UNKNOWN = "Unknown"
UNKNOWN_AIRPORT = "Unknown Airport"
FEED_AIRLINE_FOUNDED = 2000
SCHEDULED = "scheduled"

NORMALIZED_COLUMNS = ["payload_id", "pos", "flight_number", "airline_code", "airline_name",
                      "plane_code", "departure_code", "arrival_code", "scheduled_departure",
                      "scheduled_arrival"]


def _value(record: Column, key: str) -> Column:
    return F.try_element_at(record, F.lit(key))


def _with_default(record: Column, key: str, default: str) -> Column:
    return F.when(F.map_contains_key(record, key), _value(record, key)).otherwise(F.lit(default))


def normalize_records(records: DataFrame, now: dt.datetime,
                      fallback_year: int = FALLBACK_YEAR, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight loader fields of each scanned record; keeps landed_at, payload_id, pos and ``keep``.

    A time that is absent, null or not accepted ISO 8601 falls back to the
    batch clock with its year replaced.
    """
    rec = F.col("record")
    fallback = F.lit(fallback_instant(now, fallback_year)).cast("timestamp")
    parsed = with_instants(
        records,
        {"scheduled_departure": _value(rec, DEPARTURE_TIME_KEY),
         "scheduled_arrival": _value(rec, ARRIVAL_TIME_KEY)},
        keep=["landed_at", "payload_id", *keep, "pos",
              _with_default(rec, FLIGHT_NUMBER_KEY, DEFAULT_FLIGHT_NUMBER).alias("flight_number"),
              truncate_code(_value(rec, AIRLINE_CODE_KEY)).alias("airline_code"),
              _with_default(rec, AIRLINE_NAME_KEY, DEFAULT_AIRLINE_NAME).alias("airline_name"),
              truncate_code(_value(rec, PLANE_CODE_KEY)).alias("plane_code"),
              truncate_code(_value(rec, DEPARTURE_CODE_KEY)).alias("departure_code"),
              truncate_code(_value(rec, ARRIVAL_CODE_KEY)).alias("arrival_code")])
    return parsed.withColumns({c: F.coalesce(F.col(c), fallback)
                               for c in ("scheduled_departure", "scheduled_arrival")})


def distinct_time_texts(records: DataFrame) -> DataFrame:
    """Distinct non-null departure and arrival time texts of the scanned records."""
    rec = F.col("record")
    texts = records.select(F.explode(F.array(_value(rec, DEPARTURE_TIME_KEY),
                                             _value(rec, ARRIVAL_TIME_KEY))).alias("value"))
    return texts.filter(F.col("value").isNotNull()).distinct()


def airline_candidates(normalized: DataFrame, now: dt.datetime) -> DataFrame:
    """The airline row each record would add: code in both IATA and ICAO, fixed attributes."""
    stamp = F.lit(now).cast("timestamp")
    return normalized.select(
        *[c for c in ("landed_at",) if c in normalized.columns],
        "payload_id", "pos",
        F.col("airline_code").alias("iata_code"),
        F.col("airline_code").alias("icao_code"),
        "airline_name",
        F.lit(UNKNOWN).alias("country"),
        F.lit(UNKNOWN).alias("headquarters"),
        F.lit(FEED_AIRLINE_FOUNDED).cast("int").alias("founded_year"),
        stamp.alias("created_at"), stamp.alias("updated_at"))


def airport_candidates(normalized: DataFrame, now: dt.datetime) -> DataFrame:
    """Two airport rows per record: slot 0 the departure code, slot 1 the arrival code."""
    stamp = F.lit(now).cast("timestamp")
    keep = [c for c in ("landed_at",) if c in normalized.columns]
    unpivoted = normalized.select(
        *keep, "payload_id", "pos",
        F.posexplode(F.array("departure_code", "arrival_code")).alias("slot", "code"))
    return unpivoted.select(
        *keep, "payload_id", "pos", F.col("slot").cast("int").alias("slot"),
        F.col("code").alias("iata_code"), F.col("code").alias("icao_code"),
        F.lit(UNKNOWN_AIRPORT).alias("airport_name"),
        F.lit(UNKNOWN).alias("city"), F.lit(UNKNOWN).alias("country"),
        stamp.alias("created_at"), stamp.alias("updated_at"))


def flight_candidates(normalized: DataFrame, now: dt.datetime, airline_id: Column | None = None,
                      departure_airport_id: Column | None = None,
                      arrival_airport_id: Column | None = None,
                      aircraft_id: Column | None = None) -> DataFrame:
    """The flight fact each record would append.

    Keys default to the loader's constants (airline 1, aircraft 1, route 1 to 2);
    pass resolved key columns to link flights to their real dimensions.
    """
    stamp = F.lit(now).cast("timestamp")
    none = F.lit(None).cast("timestamp")
    keep = [c for c in ("landed_at", "flight_id") if c in normalized.columns]

    def key(c: Column | None, constant: int) -> Column:
        return (c if c is not None else F.lit(constant)).cast("long")

    return normalized.select(
        *keep, "payload_id", "pos", "flight_number",
        key(airline_id, 1).alias("airline_id"),
        key(aircraft_id, 1).alias("aircraft_id"),
        key(departure_airport_id, 1).alias("departure_airport_id"),
        key(arrival_airport_id, 2).alias("arrival_airport_id"),
        "scheduled_departure", "scheduled_arrival",
        none.alias("actual_departure"), none.alias("actual_arrival"),
        F.lit(SCHEDULED).alias("status"),
        stamp.alias("created_at"), stamp.alias("updated_at"))
