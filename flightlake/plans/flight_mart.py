"""The analysts' flight table: every flight with its airline, airports and aircraft spelled out, by departure date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.keys import bounded_broadcast
from flightlake.sources.zone import overwrite_parquet

COLUMNS = ["flight_id", "flight_date", "flight_number", "airline_name", "airline_code", "departure_code", "departure_city",
           "departure_country", "arrival_code", "arrival_city", "arrival_country", "registration_number", "model_name",
           "manufacturer", "scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival", "status"]


def _named(table: DataFrame, key: str, key_name: str, names: dict[str, str]) -> DataFrame:
    """One row per key (of repeated keys the least row), its columns renamed, ready to join to many flights."""
    one = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(key_name)).agg(
        F.min(F.struct(*[F.col(c).alias(name) for c, name in names.items()])).alias("_row"))
    return bounded_broadcast(one.select(key_name, "_row.*"))


def spelled_out(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored flight with the names behind its ids; a parent that is not stored leaves its columns null."""
    airlines = _named(tables["airlines"], "airline_id", "airline_id", {"airline_name": "airline_name", "iata_code": "airline_code"})
    aircrafts = _named(tables["aircrafts"], "aircraft_id", "aircraft_id", {
        "registration_number": "registration_number", "aircraft_type_id": "aircraft_type_id"})
    types = _named(tables["aircraft_types"], "aircraft_type_id", "aircraft_type_id", {
        "model_name": "model_name", "manufacturer": "manufacturer"})
    found = tables["flights"].withColumn("flight_date", F.date_from_unix_date(
        F.floor(F.unix_micros("scheduled_departure") / 86_400_000_000).cast("int")))
    found = found.join(airlines, "airline_id", "left").join(aircrafts, "aircraft_id", "left").join(
        types, "aircraft_type_id", "left")
    for end in ("departure", "arrival"):
        found = found.join(_named(tables["airports"], "airport_id", f"{end}_airport_id", {
            "iata_code": f"{end}_code", "city": f"{end}_city", "country": f"{end}_country"}), f"{end}_airport_id", "left")
    return found.select(*COLUMNS)


def write_flight_mart(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Replaces the mart at ``target``, one folder per ``flight_date``, and reads it back.

    Rows are dealt by ranges of date and id, so a busy date is several files
    and a quiet one shares its task.  Dates of an earlier run that no flight
    has any more are gone.
    """
    spark = tables["flights"].sparkSession
    mart = spelled_out(tables).repartitionByRange("flight_date", "flight_id")
    overwrite_parquet(mart, target, partition_by=("flight_date",))
    return spark.read.schema(mart.schema).parquet(target).select(*COLUMNS)
