"""Restoring the status log where a flight's stored status is not the last one logged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.changes import STATUS_REMARK
from flightlake.operators.sequence import max_id, ranked

#: The status that flights are loaded with, which is not logged.
FIRST_STATUS = "scheduled"


def missing_entries(flights: DataFrame, history: DataFrame, now: dt.datetime, remark: str = STATUS_REMARK) -> DataFrame:
    """One new history row for each flight whose status differs from its last entry, ids in order of ``flight_id``.

    The last entry has the latest time, then the largest id.  A new entry's
    time is when the flight was last updated, but never before that entry.
    Once the rows are appended, nothing is missing any more.
    """
    last = history.groupBy("flight_id").agg(F.max_by(
        F.struct("status", "status_time"), F.struct("status_time", "status_history_id")).alias("_last"))
    logged = F.when(F.col("_last").isNull(), F.lit(FIRST_STATUS)).otherwise(F.col("_last.status"))
    stamp = F.lit(now).cast("timestamp")
    missing = flights.select("flight_id", "status", "updated_at").join(last, "flight_id", "left").where(
        ~F.col("status").eqNullSafe(logged))
    numbered = ranked(missing, ["flight_id"], "status_history_id", max_id(history, "status_history_id"))
    return numbered.select(
        "status_history_id", "flight_id", "status",
        F.greatest(F.coalesce("updated_at", stamp), "_last.status_time").alias("status_time"),
        F.lit(remark).alias("remarks"), stamp.alias("created_at"))
