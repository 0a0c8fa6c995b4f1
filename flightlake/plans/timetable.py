"""The timetable as dated flights, and which of them are loaded already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.validate import TIME_OF_DAY

MICROS_A_DAY = 86_400_000_000
WEEKDAYS = r"\A[1-7]+\z"


def _broken_rules() -> Column:
    """The rules that keep a timetable entry from being used, as an array of names."""
    def unless(rule: str, holds: Column) -> Column:
        return F.when(~F.coalesce(holds, F.lit(False)), F.lit(rule))

    return F.array_compact(F.array(
        unless("time_of_day", F.col("scheduled_departure_time").rlike(TIME_OF_DAY)
               & F.col("scheduled_arrival_time").rlike(TIME_OF_DAY)),
        unless("days_of_operation", F.col("days_of_operation").rlike(WEEKDAYS)),
        unless("valid_date_range", F.col("effective_from") <= F.col("effective_until")),
        unless("different_airports", F.col("departure_airport_id") != F.col("arrival_airport_id"))))


def entries_set_aside(schedules: DataFrame) -> DataFrame:
    """``schedule_id`` and ``broken_rules`` of every entry that gives no flights."""
    return schedules.select("schedule_id", _broken_rules().alias("broken_rules")).where(F.size("broken_rules") > 0)


def _micros_of_day(text: str) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("long")

    fraction = F.rpad(F.substring(text, 10, 6), 6, "0").try_cast("long")
    return ((part(1, 2) * 60 + part(4, 2)) * 60 + part(7, 2)) * 1_000_000 + fraction


def dated_flights(schedules: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per usable timetable entry and date on which it flies, with the stored flight of that date.

    An entry flies on every date of its validity whose weekday it names.  Times
    are UTC; an arrival earlier in the day than the departure is on the next
    day.  ``flight_id`` is the least id among the stored flights of the same
    airline, number and date of departure, or null.
    """
    usable = schedules.where(F.size(_broken_rules()) == 0).select(
        "schedule_id", "airline_id", "flight_number", "departure_airport_id", "arrival_airport_id", "days_of_operation",
        _micros_of_day("scheduled_departure_time").alias("_leaves"),
        _micros_of_day("scheduled_arrival_time").alias("_lands"),
        F.explode(F.sequence("effective_from", "effective_until")).alias("flight_date"))
    dated = usable.where(F.col("days_of_operation").contains((F.weekday("flight_date") + 1).cast("string")))
    midnight = F.unix_date("flight_date").cast("long") * MICROS_A_DAY
    next_day = F.when(F.col("_lands") < F.col("_leaves"), MICROS_A_DAY).otherwise(0)
    stored = (flights.select("airline_id", "flight_number", "flight_id", F.date_from_unix_date(
        F.floor(F.unix_micros("scheduled_departure") / MICROS_A_DAY).cast("int")).alias("flight_date"))
        .groupBy("airline_id", "flight_number", "flight_date").agg(F.min("flight_id").alias("flight_id")))
    return dated.join(stored, ["airline_id", "flight_number", "flight_date"], "left").select(
        "schedule_id", "flight_date", "airline_id", "flight_number", "departure_airport_id", "arrival_airport_id",
        F.timestamp_micros(midnight + F.col("_leaves")).alias("scheduled_departure"),
        F.timestamp_micros(midnight + next_day + F.col("_lands")).alias("scheduled_arrival"), "flight_id")
