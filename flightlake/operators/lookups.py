"""Selective reads of the stored tables.

The operational database kept secondary indexes for these lookups; on Parquet
the same questions are filters that Spark pushes into the scan, where row
group statistics (sharpened by a clustered write) let it skip data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.keys import bounded_broadcast

FLIGHT_ATTRIBUTES = ("airline_id", "aircraft_id", "departure_airport_id", "arrival_airport_id", "status")


def _in(column: str, values: Iterable) -> Column:
    return F.col(column).isin(list(values))


def flights_by_attribute(flights: DataFrame, **attributes: Iterable) -> DataFrame:
    """Flights matching every given attribute; values within one attribute combine with OR.

    Text compares exactly.  Unknown attribute names raise.
    """
    unknown = set(attributes) - set(FLIGHT_ATTRIBUTES)
    if unknown:
        raise ValueError(f"unknown flight attributes: {sorted(unknown)}")
    condition = F.lit(True)
    for name, values in attributes.items():
        if values is not None:
            condition = condition & _in(name, values)
    return flights.filter(condition)


def flights_by_departure_range(flights: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Flights with start <= scheduled_departure < end."""
    c = F.col("scheduled_departure")
    return flights.filter((c >= F.lit(start)) & (c < F.lit(end)))


def airports_by_location(airports: DataFrame, cities: Iterable[str] = (),
                         countries: Iterable[str] = ()) -> DataFrame:
    """Airports whose city is in ``cities`` or whose country is in ``countries`` (exact text)."""
    cities, countries = list(cities), list(countries)
    condition = F.lit(False)
    if cities:
        condition = condition | _in("city", cities)
    if countries:
        condition = condition | _in("country", countries)
    return airports.filter(condition)


def status_history_lookup(history: DataFrame, flight_ids: Iterable[int] | None = None,
                          start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """History entries of the given flights and/or status_time in [start, end), in flight and time order."""
    condition = F.lit(True)
    if flight_ids is not None:
        condition = condition & _in("flight_id", flight_ids)
    if start is not None:
        condition = condition & (F.col("status_time") >= F.lit(start))
    if end is not None:
        condition = condition & (F.col("status_time") < F.lit(end))
    return history.filter(condition).orderBy("flight_id", "status_time", "status_history_id")


def flight_status_as_of(history: DataFrame, t: dt.datetime) -> DataFrame:
    """Each flight's logged status at instant ``t``: its latest entry at or before ``t``.

    Ties on status_time go to the largest status_history_id; rows stored twice
    count once.  Partial aggregation keeps a flight with many entries cheap.
    """
    latest = F.max_by(F.struct("status", "status_time", "status_history_id"),
                      F.struct("status_time", "status_history_id"))
    return (history.filter(F.col("status_time") <= F.lit(t))
            .groupBy("flight_id").agg(latest.alias("s"))
            .select("flight_id", "s.status", "s.status_time", "s.status_history_id"))


def reloaded_flights(flights: DataFrame) -> DataFrame:
    """Flights loaded more than once under new ids, by (flight_number, scheduled_departure).

    Each flight other than the smallest id of its natural key gives one row
    with that kept id.  The keys held more than once come from a partial
    aggregation, so a key shared by a third of all flights costs one small
    record per task; they are broadcast only when a bounded count shows few.
    Keys compare null-safely, as a window partition groups nulls.
    """
    key = ["flight_number", "scheduled_departure"]
    rows = flights.select("flight_id", *key)
    repeated = (rows.groupBy(*[F.col(k).alias("_" + k) for k in key])
                .agg(F.min("flight_id").alias("kept_flight_id"), F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).drop("_n"))
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_" + k)) for k in key])
    return (rows.join(bounded_broadcast(repeated), match)
            .filter(F.col("flight_id") != F.col("kept_flight_id"))
            .select("flight_id", "kept_flight_id", *key))
