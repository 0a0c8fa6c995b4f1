"""Status updates onto flights, with the status history they imply.

Updates apply in arrival order (``seq``); rows delivered twice count once and
updates naming no flight do nothing.  Each updated flight takes its last
update's status and a fresh ``updated_at``; every update that really changes
the status logs one history row.  The updated flights table is written to a
new location (never over its input) and the history rows are appended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.changes import (STATUS_REMARK, distinct_updates, history_columns,
                                          status_change_log, status_changed, status_steps, update_with_timestamp)
from flightlake.operators.sequence import max_id
from flightlake.session import cut_lineage
from flightlake.spec import FLIGHTS


@dataclass
class StatusRun:
    flights: DataFrame      # the whole flights table after the updates
    history: DataFrame      # the history rows logged (with seq)
    summary: DataFrame      # flight_id, old_status, new_status, changes


def plan_status_updates(flights: DataFrame, history: DataFrame, updates: DataFrame, now: dt.datetime,
                        remark: str = STATUS_REMARK, history_start: int | None = None) -> StatusRun:
    updates = distinct_updates(updates.select("seq", "flight_id", "status", "status_time"))
    steps = cut_lineage(status_steps(flights, updates))
    start = max_id(history, "status_history_id") if history_start is None else history_start
    logged = status_change_log(steps, start, now, remark)
    updated = update_with_timestamp(flights, FLIGHTS, steps.select("flight_id", "seq", "status"),
                                    ["status"], now)
    summary = steps.groupBy("flight_id").agg(
        F.first("stored_status").alias("old_status"), F.max_by("status", "seq").alias("new_status"),
        F.count_if(status_changed()).cast("int").alias("changes"))
    return StatusRun(flights=updated, history=logged, summary=summary)


def write_status_run(run: StatusRun, flights_out: str, history_out: str) -> None:
    """Writes the updated flights to ``flights_out`` and appends the new history rows."""
    run.flights.write.mode("overwrite").parquet(flights_out)
    history_columns(run.history).write.mode("append").parquet(history_out)
