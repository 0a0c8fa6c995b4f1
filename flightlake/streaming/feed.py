"""The feed load as a restartable Structured Streaming query.

Newly landed payload files are read as a stream; each micro-batch runs the
whole feed load (rules, first-wins dimensions, numbered flights) onto the
tables as left by the earlier batches and writes its rows as batch
``batch_id`` of each stored table.  A batch that is replayed after a crash
rewrites only its own batch folders and reads only earlier ones, so a restart
from the checkpoint writes no row twice and skips none.  Files must land in
``landed_at`` order for the result to equal one load over all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightlake.plans.feed_load import plan_feed_load, write_feed_load
from flightlake.spec import FEED_PAYLOADS_SCHEMA
from flightlake.store import StoredTable

DIMENSIONS = ("airlines", "airports", "aircraft_types", "aircrafts", "flights")
OUTPUTS = ("feed_flights", "feed_quarantine", "seed_clashes")


def feed_tables(spark: SparkSession, root: str, bases: dict[str, str]) -> dict[str, StoredTable]:
    """Stored tables of a feed load: ``bases`` gives the read-only base of each dimension."""
    tables = {n: StoredTable(spark, n, root, bases.get(n)) for n in DIMENSIONS}
    tables.update({n: StoredTable(spark, n, root) for n in OUTPUTS})
    return tables


def apply_feed_batch(payloads: DataFrame, batch_id: int, tables: dict[str, StoredTable],
                     now: dt.datetime) -> None:
    """Loads one micro-batch of payloads onto the tables left by batches before it."""
    current = {n: tables[n].read(before=batch_id) for n in DIMENSIONS}
    write_feed_load(plan_feed_load(payloads, current, now), tables, batch_id)


def start_feed_stream(spark: SparkSession, source: str, tables: dict[str, StoredTable], checkpoint: str,
                      now: dt.datetime, files_per_batch: int = 1, source_format: str = "parquet",
                      available_now: bool = True) -> StreamingQuery:
    """Starts the stream over the payload files landing in ``source``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps polling.  ``checkpoint`` must be on storage every executor shares.
    """
    stream = (spark.readStream.format(source_format).schema(FEED_PAYLOADS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).load(source))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: apply_feed_batch(df, bid, tables, now))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
