"""The busiest hour of every day at each airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlake.plans.punctuality import without_reloaded

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def airport_movements(flights: DataFrame) -> DataFrame:
    """``airport_id``, ``time`` (microseconds since 1970) and the departures and arrivals at that instant.

    Cancelled flights do not move, and flights that were loaded again count
    once.  The counts are reduced before the shuffle, so a hub with a third of
    all flights sends one small record per task and instant.
    """
    kept = without_reloaded(flights, ["departure_airport_id", "arrival_airport_id", "scheduled_arrival", "status"])
    flying = kept.where(F.coalesce(F.lower(F.trim("status")) != "cancelled", F.lit(True)))
    movements = flying.select(F.explode(F.array(
        F.struct(F.col("departure_airport_id").alias("airport_id"), F.unix_micros("scheduled_departure").alias("time"),
                 F.lit(1).alias("departure")),
        F.struct(F.col("arrival_airport_id").alias("airport_id"), F.unix_micros("scheduled_arrival").alias("time"),
                 F.lit(0).alias("departure")))).alias("m")).select("m.*")
    return movements.where("time is not null").groupBy("airport_id", "time").agg(
        F.sum("departure").alias("departures"), F.sum(1 - F.col("departure")).alias("arrivals"))


def peak_hours(flights: DataFrame) -> DataFrame:
    """One row per airport and UTC date with a movement: all its movements and its busiest 60 minutes.

    An hour may start at any movement and may run past midnight; the earliest
    of equally busy ones counts.  Each instant is looked at with those of its
    own clock hour and the next, so no task holds an airport's whole history.
    """
    instants = airport_movements(flights)
    own = F.floor(F.col("time") / HOUR)
    # A copy in the clock hour before serves the hours that start there.
    blocks = instants.withColumn("block", F.explode(F.array(own, own - 1)))
    ahead = Window.partitionBy("airport_id", "block").orderBy("time").rangeBetween(0, HOUR - 1)
    starts = blocks.select(
        "airport_id", "time", "block", (F.col("departures") + F.col("arrivals")).alias("here"),
        F.sum("departures").over(ahead).alias("departures"), F.sum("arrivals").over(ahead).alias("arrivals")
    ).where(own == F.col("block"))
    total = F.col("departures") + F.col("arrivals")
    busiest = F.min_by(F.struct("time", "departures", "arrivals"), F.struct(-total, "time"))
    day = F.date_from_unix_date(F.floor(F.col("time") / DAY).cast("int"))
    return starts.groupBy("airport_id", day.alias("movement_date")).agg(
        F.sum("here").alias("movements"), busiest.alias("peak")).select(
        "airport_id", "movement_date", "movements", F.timestamp_micros("peak.time").alias("peak_start"),
        (F.col("peak.departures") + F.col("peak.arrivals")).alias("peak_movements"),
        F.col("peak.departures").alias("peak_departures"), F.col("peak.arrivals").alias("peak_arrivals"))
