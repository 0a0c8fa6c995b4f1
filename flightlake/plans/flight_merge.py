"""Merging a feed into the stored flights, so that a flight listed again is brought up to date and not stored twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.sequence import max_id, ranked
from flightlake.plans.feed_load import FeedLoad, new_rows
from flightlake.session import cut_lineage
from flightlake.spec import FLIGHTS
from flightlake.store import StoredTable, begin_load, finish_load

SAME_FLIGHT = ["flight_number", "scheduled_departure"]
#: What the feed knows better than the stored flight.
FROM_FEED = ["airline_id", "departure_airport_id", "arrival_airport_id", "scheduled_arrival"]
KEPT = ["aircraft_id", "status", "created_at", "updated_at"]


def merged_flights(records: DataFrame, stored: DataFrame, now: dt.datetime) -> DataFrame:
    """``flight_id``, ``action`` and the values afterwards of each flight that ``records`` list.

    ``records`` are flights whose ``flight_id`` rises in feed order; the last of
    a flight counts.  It updates the stored flight of the same number and
    departure (the least id if there are several) or adds one, numbered by
    first record.  Both sides are reduced to one row per flight before they
    meet, so a flight listed again and again is no hot key.
    """
    listed = records.groupBy(*SAME_FLIGHT).agg(
        F.max_by(F.struct(*FROM_FEED, *KEPT), "flight_id").alias("new"), F.min("flight_id").alias("place"))
    held = stored.groupBy(*[F.col(c).alias(f"_{c}") for c in SAME_FLIGHT]).agg(
        F.min_by(F.struct("flight_id", *FROM_FEED, *KEPT), "flight_id").alias("old"))
    same = [F.col(c) == F.col(f"_{c}") for c in SAME_FLIGHT]
    met = cut_lineage(listed.join(held, same[0] & same[1], "left").select(*SAME_FLIGHT, "new", "old", "place"))
    differs = F.lit(False)
    for c in FROM_FEED:
        differs |= ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    stamp = F.when(F.col("action") == "updated", F.lit(now).cast("timestamp")).otherwise(F.col("old.updated_at"))
    known = met.where("old is not null").withColumn("action", F.when(differs, "updated").otherwise("unchanged")).select(
        "old.flight_id", "action", *SAME_FLIGHT, *[f"new.{c}" for c in FROM_FEED],
        *[f"old.{c}" for c in KEPT if c != "updated_at"], stamp.alias("updated_at"))
    added = ranked(met.where("old is null").select("place", *SAME_FLIGHT, "new"), ["place"], "flight_id",
                   max_id(stored, "flight_id")).select(
        "flight_id", F.lit("inserted").alias("action"), *SAME_FLIGHT, "new.*")
    columns = ["flight_id", "action", *[c for c in FLIGHTS.columns if c in added.columns and c != "flight_id"]]
    return known.select(*columns).unionByName(added.select(*columns))


def whole_table(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """All flights after the merge: stored ones with their updates, then the inserted ones."""
    updates = merged.where("action = 'updated'").select("flight_id", F.struct(*FROM_FEED, "updated_at").alias("_new"))
    taken = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in [*FROM_FEED, "updated_at"]}
    kept = stored.join(updates, "flight_id", "left").withColumns(taken).select(*FLIGHTS.columns)
    return kept.unionByName(merged.where("action = 'inserted'").drop("action"), allowMissingColumns=True)


def merge_feed(load: FeedLoad, tables: dict[str, StoredTable], now: dt.datetime, batch_id: int) -> DataFrame:
    """Merges ``load`` into the stored flights and returns one row per flight of the feed.

    Writes, as one commit: the new rows of the other tables, what was set aside,
    and the whole flights table as batch ``batch_id`` of ``merged_flights``.
    The load's tables must be those that ``tables`` show.
    """
    stored = load.tables["flights"]
    spark, root = stored.sparkSession, tables["merged_flights"].root
    merged = cut_lineage(merged_flights(load.flights, stored, now))
    begin_load(spark, root, batch_id)
    rows = {name: added for name, added in new_rows(load).items() if name != "flights"}
    rows |= {"feed_quarantine": load.quarantine, "seed_clashes": load.seed_clashes,
             "merged_flights": whole_table(stored, merged)}
    for name, added in rows.items():
        tables[name].append(added, batch_id)
    finish_load(spark, root, batch_id)
    return merged
