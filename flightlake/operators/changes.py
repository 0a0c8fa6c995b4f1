"""Applying updates to stored tables: audit stamps and the flight status history.

Updates arrive as rows keyed by the table's id with an arrival order.  The
last update per key wins and every matched row gets ``updated_at = now``,
changed or not (the timetable keeps its stamps).  A status update that really
changes a flight's status also logs one status history row.  Both are joins
and per-key windows; nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlake.operators.sequence import ranked
from flightlake.spec import FLIGHT_STATUS_HISTORY, TableSpec

# The remark written on every status change logged from an update (Russian for
# "automatic status update").
STATUS_REMARK = "Автоматическое обновление статуса"


def distinct_updates(updates: DataFrame, order: str = "seq") -> DataFrame:
    """Updates with rows repeated in full (same arrival number) counted once.

    ``dropDuplicates`` would be planned anew for each reader of the result,
    and Spark would not see that they can share the shuffles that follow.
    """
    first = [F.first(c).alias(c) for c in updates.columns if c != order]
    return updates.groupBy(order).agg(*first).select(*updates.columns)


def last_updates(updates: DataFrame, key: str, columns: list[str], order: str = "seq") -> DataFrame:
    """One row per key: the values of ``columns`` from its last update (nulls kept)."""
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return updates.groupBy(key).agg(last.alias("_last")).select(key, "_last.*")


def update_with_timestamp(table: DataFrame, spec: TableSpec, updates: DataFrame, columns: list[str],
                          now: dt.datetime, order: str = "seq") -> DataFrame:
    """``table`` with each matched row taking its last update's ``columns``.

    Matched rows get ``updated_at = now`` even when nothing changed, unless the
    table's spec has no such rule.  Updates naming no stored row create nothing.
    Returns every stored row once, in the table's columns.
    """
    key = spec.primary_key
    last = last_updates(updates, key, columns, order).select(
        key, F.lit(True).alias("_matched"), *[F.col(c).alias("_new_" + c) for c in columns])
    joined = table.join(last, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(matched, F.col("_new_" + c)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and spec.stamps_on_update:
            out.append(F.when(matched, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def status_steps(flights: DataFrame, updates: DataFrame, order: str = "seq",
                 buckets: int | None = None) -> DataFrame:
    """Each update to a stored flight with the status just before it.

    ``previous`` is the flight's previous update's status, or the stored
    status for its first update.  Updates naming no flight are dropped.
    ``order`` must be unique per update.

    A window over each flight alone would put a flight holding a third of all
    updates into one task.  Instead the order range is cut into ``buckets``
    equal-width slices (default: the shuffle partitions) and the window runs
    per flight and slice.  The first update of a slice takes the last status
    of the flight's previous slice, found by a window over one row per flight
    and slice.
    """
    spark = updates.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = flights.select("flight_id", F.col("status").alias("_stored")).dropDuplicates(["flight_id"])
    lo, hi = updates.agg(F.min(order), F.max(order)).first()
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // n))
    # Updates without a place in the order stand before all others, so that no slice is null.
    place = F.coalesce(F.floor((F.col(order) - F.lit(lo or 0)) / F.lit(width)), F.lit(-1))
    # The last updates per slice and the window below both read this one shuffle, whose columns must be the same.
    sliced = updates.withColumn("_slice", place).repartition("flight_id", "_slice")
    per_slice = (sliced.groupBy("flight_id", "_slice")
                 .agg(F.max_by(F.struct(*updates.columns), order).alias("_last"))
                 .select("flight_id", "_slice", F.col("_last.status").alias("_last")))
    slices = Window.partitionBy("flight_id").orderBy("_slice")
    # Only one row per flight and slice meets the flights, so a flight with many updates is no hot key.
    carried = per_slice.join(stored, "flight_id").select(
        "flight_id", "_slice", "_stored",
        (F.row_number().over(slices) == 1).alias("_first_slice"),
        F.lag("_last").over(slices).alias("_carry"))

    w = Window.partitionBy("flight_id", "_slice").orderBy(order)
    first_in_slice = F.row_number().over(w) == 1
    previous = (F.when(first_in_slice & F.col("_first_slice"), F.col("_stored"))
                .when(first_in_slice, F.col("_carry"))
                .otherwise(F.lag("status").over(w)))
    return (sliced.join(carried, ["flight_id", "_slice"])
            .withColumn("previous", previous).filter(F.col(order).isNotNull())
            .withColumnRenamed("_stored", "stored_status")
            .drop("_slice", "_first_slice", "_carry"))


def status_changed() -> Column:
    """Whether a step really changes the status: an exact comparison, never true with a null on either side."""
    return F.coalesce(F.col("status") != F.col("previous"), F.lit(False))


def status_change_log(steps: DataFrame, start_id: int, now: dt.datetime, remark: str = STATUS_REMARK,
                      order: str = "seq") -> DataFrame:
    """History rows for the steps that really change the status, ids in update order."""
    changed = steps.filter(status_changed())
    stamp = F.lit(now).cast("timestamp")
    numbered = ranked(changed.select(order, "flight_id", "status", "status_time"), [order],
                      "status_history_id", start_id)
    return numbered.select(
        "status_history_id", "flight_id", "status",
        F.coalesce(F.col("status_time"), stamp).alias("status_time"),
        F.lit(remark).alias("remarks"), stamp.alias("created_at"), order)


def history_columns(df: DataFrame) -> DataFrame:
    return df.select(*FLIGHT_STATUS_HISTORY.columns)


def history_rows_from_updates(updates: DataFrame, start_id: int, order: str = "seq") -> DataFrame:
    """New status history rows straight from updates: one per distinct arrival number with a
    status and a time, numbered in arrival order after ``start_id``; remarks an explicit null.

    ``created_at`` is left out so that the table's default (the batch time) fills it.
    """
    usable = distinct_updates(updates, order).filter(
        F.col("status").isNotNull() & F.col("status_time").isNotNull())
    numbered = ranked(usable.select(order, "flight_id", "status", "status_time"), [order],
                      "status_history_id", start_id)
    return numbered.select("status_history_id", "flight_id", "status", "status_time",
                           F.lit(None).cast("string").alias("remarks"))
