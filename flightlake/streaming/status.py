"""Status updates as a restartable Structured Streaming query.

The last update of each flight is kept as the stream's state.  Updates that
follow it need nothing else, so a micro-batch costs the same however many came
before it.  Only flights with an update that lands late, or again, are looked
up among all earlier updates.  There each update takes its place by ``seq``,
so a late one counts as if it had come in time, and every change that is not
in the history yet is logged, also one that an earlier update became through
a late one.  A logged row stays, even if a late update already brought the
same status.  Replaying a batch rewrites only its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlake.operators.changes import (STATUS_REMARK, distinct_updates, history_columns, status_change_log,
                                          status_changed, status_steps, update_with_timestamp)
from flightlake.operators.sequence import max_id
from flightlake.session import cut_lineage
from flightlake.spec import FLIGHTS, STATUS_UPDATES_SCHEMA
from flightlake.store import StoredTable, batch_name

UPDATE_COLUMNS = ["flight_id", "seq", "status", "status_time"]


# Each batch stores the flights that it changed; every so many batches, all flights are stored in one.
WHOLE_STATE_EVERY = 50


def status_tables(spark: SparkSession, root: str, history_base: str) -> dict[str, StoredTable]:
    return {"status_steps": StoredTable(spark, "status_steps", root),
            "last_updates": StoredTable(spark, "last_updates", root),
            "flight_status_history": StoredTable(spark, "flight_status_history", root, history_base)}


def _applied(steps: DataFrame) -> DataFrame:
    """Each applied update once; one whose change was logged later is stored a second time."""
    return steps.groupBy("flight_id", "seq").agg(
        F.first("status").alias("status"), F.first("status_time").alias("status_time"), F.max("logged").alias("logged"))


def _last_of_each(steps: DataFrame) -> DataFrame:
    return steps.groupBy("flight_id").agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("seq"))


def last_update_of_flights(table: StoredTable, before: int, schema_from: DataFrame) -> DataFrame:
    """flight_id, status and seq of the last update that batches below ``before`` applied to each flight."""
    whole = max(0, before - 1) // WHOLE_STATE_EVERY * WHOLE_STATE_EVERY
    return _last_of_each(table.read(before, schema_from.select("flight_id", "status", "seq"), since=whole))


def _last_history_id(history: StoredTable, before: int) -> int:
    """The largest id in the history; ids rise from batch to batch, so the last one with rows holds it."""
    for batch in reversed([i for i in history.batch_ids() if i < before]):
        rows = history.spark.read.parquet(f"{history.batches_path}/{batch_name(batch)}")
        if not rows.isEmpty():
            return max_id(rows, "status_history_id")
    return max_id(history.read(before=0), "status_history_id")


def _steps_in_order(rows: DataFrame, flights: DataFrame, last: DataFrame) -> DataFrame:
    """Steps of updates that all follow the last one applied to their flight."""
    last = last.select("flight_id", F.col("status").alias("_last"), F.lit(True).alias("_updated"))
    current = flights.select("flight_id", "status").join(last, "flight_id", "left").select(
        "flight_id", F.when(F.col("_updated"), F.col("_last")).otherwise(F.col("status")).alias("status"))
    return status_steps(current, rows.withColumn("fresh", F.lit(True)))


def _steps_with_earlier(rows: DataFrame, flights: DataFrame, earlier: DataFrame) -> DataFrame:
    """Steps of updates among all earlier ones of their flights; those applied before are no longer fresh."""
    fresh = rows.join(earlier.select("seq"), "seq", "left_anti")
    return status_steps(flights, fresh.withColumn("fresh", F.lit(True)).unionByName(
        earlier.withColumn("fresh", F.lit(False))))


def apply_status_batch(updates: DataFrame, batch_id: int, flights: DataFrame,
                       tables: dict[str, StoredTable], now: dt.datetime, remark: str = STATUS_REMARK) -> None:
    steps_table, history_table = tables["status_steps"], tables["flight_status_history"]
    rows = cut_lineage(distinct_updates(updates).select(*UPDATE_COLUMNS, F.lit(False).alias("logged")))
    last = cut_lineage(last_update_of_flights(tables["last_updates"], batch_id, rows))
    behind = cut_lineage(rows.join(last.select("flight_id", F.col("seq").alias("_seq")), "flight_id")
                         .filter(F.col("seq") <= F.col("_seq")).select("flight_id").distinct())
    steps = _steps_in_order(rows.join(behind, "flight_id", "left_anti"), flights, last)
    if not behind.isEmpty():
        earlier = _applied(steps_table.read(before=batch_id).join(behind, "flight_id", "left_semi"))
        steps = steps.unionByName(_steps_with_earlier(rows.join(behind, "flight_id", "left_semi"), flights, earlier))
    steps = cut_lineage(steps)

    unlogged = steps.filter(~F.col("logged"))
    logged = status_change_log(unlogged, _last_history_id(history_table, batch_id), now, remark)
    history_table.append(history_columns(logged), batch_id)
    steps_table.append(unlogged.filter(F.col("fresh") | status_changed())
                       .select(*UPDATE_COLUMNS, status_changed().alias("logged")), batch_id)
    state = steps.select("flight_id", "status", "seq")
    if batch_id % WHOLE_STATE_EVERY == 0:
        state = state.unionByName(last)
    tables["last_updates"].append(_last_of_each(state), batch_id)


def status_summary(flights: DataFrame, tables: dict[str, StoredTable]) -> DataFrame:
    """flight_id, old_status (stored), new_status, changes over every batch applied so far."""
    steps = status_steps(flights, _applied(tables["status_steps"].read()))
    return steps.groupBy("flight_id").agg(
        F.first("stored_status").alias("old_status"), F.max_by("status", "seq").alias("new_status"),
        F.count_if(status_changed()).cast("int").alias("changes"))


def write_flights(flights: DataFrame, tables: dict[str, StoredTable], target: str, now: dt.datetime) -> DataFrame:
    """Writes the flights with their latest status to ``target``, a new location, and reads them back.

    Every flight with an update takes ``now`` as its ``updated_at``; the others stay as they were.
    """
    state = tables["last_updates"]
    last = last_update_of_flights(state, max(state.batch_ids(), default=-1) + 1, flights.withColumn("seq", F.lit(0)))
    updated = update_with_timestamp(flights, FLIGHTS, last, ["status"], now)
    updated.write.parquet(target)
    return flights.sparkSession.read.parquet(target)


def start_status_stream(spark: SparkSession, source: str, flights: DataFrame, tables: dict[str, StoredTable],
                        checkpoint: str, now: dt.datetime, files_per_batch: int = 1,
                        source_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.format(source_format).schema(STATUS_UPDATES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).load(source))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: apply_status_batch(df, bid, flights, tables, now))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
