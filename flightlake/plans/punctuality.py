"""Monthly punctuality of each airline at each departure airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.medians import exact_medians

GROUP = ["airline_id", "departure_airport_id", "month"]
MICROS_A_MINUTE = 60_000_000


def without_reloaded(flights: DataFrame, columns: list[str]) -> DataFrame:
    """One flight per number and scheduled departure, the one with the least id, reduced before the shuffle."""
    return flights.groupBy("flight_number", "scheduled_departure").agg(
        F.min_by(F.struct("flight_id", *columns), "flight_id").alias("_flight")).select("scheduled_departure", "_flight.*")


def _late(event: str) -> Column:
    return F.unix_micros(f"actual_{event}") - F.unix_micros(f"scheduled_{event}")


def punctuality(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and delays in minutes by airline, departure airport and month (UTC) of departure.

    Flights that were loaded again count once.  Means and medians cover the
    flights that have departed or arrived; early ones count as negative.
    """
    kept = without_reloaded(flights, ["airline_id", "departure_airport_id", "actual_departure", "scheduled_arrival",
                                      "actual_arrival", "status"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("scheduled_departure") / 86_400_000_000).cast("int"))
    flown = kept.select("flight_id", "airline_id", "departure_airport_id", F.trunc(day, "month").alias("month"),
                        (F.lower(F.trim("status")) == "cancelled").alias("cancelled"),
                        _late("departure").alias("departure"), _late("arrival").alias("arrival"))

    def mean(event: str) -> Column:
        return (F.sum(event) / F.count(event) / MICROS_A_MINUTE).alias(f"mean_{event}_delay")

    report = flown.groupBy(*GROUP).agg(
        F.count("*").alias("flights"), F.count_if("cancelled").alias("cancelled"), F.count("departure").alias("departed"),
        F.count("arrival").alias("arrived"), mean("departure"), mean("arrival"))
    delays = flown.select("flight_id", *GROUP, F.explode(F.array(*[
        F.struct(F.lit(event).alias("event"), F.col(event).alias("late")) for event in ("departure", "arrival")])).alias("d")
    ).select("flight_id", *GROUP, "d.*")
    medians = exact_medians(delays, [*GROUP, "event"], "late", "flight_id").groupBy(*GROUP).agg(*[
        F.max(F.when(F.col("event") == event, F.col("median") / MICROS_A_MINUTE)).alias(f"median_{event}_delay")
        for event in ("departure", "arrival")])
    same = [report[c].eqNullSafe(medians[c]) for c in GROUP]
    return report.join(medians, same[0] & same[1] & same[2], "left").select(
        *[report[c] for c in GROUP], "flights", "cancelled", "departed", "arrived", "mean_departure_delay",
        "median_departure_delay", "mean_arrival_delay", "median_arrival_delay")
