"""Departure delays of coming flights, learned from those flown before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.keys import bounded_broadcast
from flightlake.plans.punctuality import MICROS_A_MINUTE, without_reloaded
from flightlake.session import cut_lineage

#: What a delay may depend on.  One held-out flight in HELD_OUT decides whether it does.
FACTORS = ("airline_id", "departure_airport_id", "hour")
HELD_OUT = 5
LEAST_GAIN = 0.01


def _median(value: str) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def _effects(rows: DataFrame, factor: str) -> DataFrame:
    """The median rest of the delay for each value of ``factor``: a small table."""
    return rows.where(F.col(factor).isNotNull()).groupBy(factor).agg(_median("rest").alias(f"by_{factor}"))


def _with_effects(rows: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    return rows.join(bounded_broadcast(effects), factor, "left").fillna(0.0, [f"by_{factor}"])


def learn_effects(flown: DataFrame) -> tuple[float, list[tuple[str, DataFrame]]]:
    """The median delay, then the effects to add to it, most telling factor first.

    ``flown`` has ``flight_id``, ``delay`` and the FACTORS.  Each step takes the
    factor that leaves the least mean error on held-out flights, and the search
    ends when none lowers that error by LEAST_GAIN.  So a factor that only
    repeats noise is left out.  Medians have a small, fixed size in every task.
    """
    overall = flown.agg(_median("delay")).first()[0]
    if overall is None:
        return 0.0, []
    rows = cut_lineage(flown.select("flight_id", *FACTORS, (F.col("delay") - overall).alias("rest")))
    held_out = F.pmod(F.xxhash64("flight_id"), F.lit(HELD_OUT)) == 0
    chosen: list[tuple[str, DataFrame]] = []
    while left := [f for f in FACTORS if f not in dict(chosen)]:
        tried = rows.where(held_out)
        for factor in left:
            tried = _with_effects(tried, _effects(rows.where(~held_out), factor), factor)
        errors = tried.agg(F.avg(F.abs("rest")).alias("now"), *[
            F.avg(F.abs(F.col("rest") - F.col(f"by_{f}"))).alias(f) for f in left]).first()
        best = min(left, key=lambda f: errors[f] if errors[f] is not None else float("inf"))
        if not errors["now"] or errors[best] > errors["now"] * (1 - LEAST_GAIN):
            break
        effects = cut_lineage(_effects(rows, best))
        chosen.append((best, effects))
        rows = cut_lineage(_with_effects(rows, effects, best).withColumn("rest", F.col("rest") - F.col(f"by_{best}"))
                           .drop(f"by_{best}"))
    return overall, chosen


def forecast_delays(flights: DataFrame, since: dt.datetime) -> DataFrame:
    """The delay in minutes forecast for each flight scheduled at or after ``since``, beside the actual one.

    Learns only from flights that were due and left before ``since``.  Flights
    that were loaded again count once.  Without any flight to learn from, the
    forecast is 0.
    """
    start = F.lit(since).cast("timestamp")
    late = (F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure")) / MICROS_A_MINUTE
    hour = F.floor(F.pmod(F.unix_micros("scheduled_departure"), F.lit(86_400_000_000)) / 3_600_000_000)
    kept = without_reloaded(flights, ["airline_id", "departure_airport_id", "actual_departure"]).select(
        "*", hour.alias("hour"), late.alias("delay"))
    overall, effects = learn_effects(kept.where((F.col("scheduled_departure") < start) & (F.col("actual_departure") < start)))
    coming = kept.where(F.col("scheduled_departure") >= start).withColumn("predicted_delay", F.lit(float(overall)))
    for factor, table in effects:
        coming = _with_effects(coming, table, factor).withColumn(
            "predicted_delay", F.col("predicted_delay") + F.col(f"by_{factor}"))
    return coming.select("flight_id", "scheduled_departure", F.col("delay").alias("actual_delay"), "predicted_delay")
