"""The feed load day by day: every day's payloads are one load, visible whole or not at all.

All days that are due are planned together, since a day's ids follow from the
days before it and one plan numbers them all.  Each table is written once,
with one batch folder per day; then the days are committed in order.  A
reader sees the tables as they stood after any of these loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.plans.feed_load import FLIGHT_OUTPUT, plan_feed_load
from flightlake.session import cut_lineage, literal_rows
from flightlake.spec import SPECS
from flightlake.store import BATCH_PREFIX, StoredTable, begin_load, finish_load, finished_loads

LOADED = ("airlines", "airports", "aircraft_types", "aircrafts", "flights")


def day_number(instant: Column) -> Column:
    """The UTC day of a timestamp as the number yyyymmdd, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def _write_days(table: StoredTable, rows: DataFrame) -> None:
    """Writes ``rows`` into one batch folder for each ``_day``, replacing what a broken load left there."""
    folder = BATCH_PREFIX.rstrip("=")
    (rows.withColumn(folder, F.lpad(F.col("_day").cast("string"), 12, "0")).drop("_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder)
     .parquet(table.batches_path))


def load_days(payloads: DataFrame, tables: dict[str, StoredTable], now: dt.datetime) -> list[int]:
    """Loads every day of ``payloads`` that is not loaded yet and returns these days.

    The result equals one load of all payloads, with the same rows and ids;
    seed rows belong to the first day.  A day is the UTC date of ``landed_at``,
    so a day that has passed gains no payload later.  A run that breaks off
    shows only the days it had committed, and the next run does the rest.
    """
    spark, root = tables["flights"].spark, tables["flights"].root
    done = finished_loads(spark, root)
    dated = payloads.withColumn("_day", day_number(F.col("landed_at")))
    days = sorted(r[0] for r in dated.select("_day").distinct().collect() if r[0] not in done)
    if not days:
        return []
    due = dated.where(~F.col("_day").isin(done)) if done else dated
    load = plan_feed_load(due.drop("_day"), {name: tables[name].read() for name in LOADED}, now)
    day = day_number(F.col("landed_at")).alias("_day")
    flights = cut_lineage(load.placed_flights.select(day, *FLIGHT_OUTPUT))
    first = F.lit(days[0]).alias("_day")
    rows = {name: load.seed_rows[name].select(first, *SPECS[name].columns) for name in LOADED if name != "flights"}
    rows["airlines"] = rows["airlines"].union(load.placed_airlines.select(day, *SPECS["airlines"].columns))
    rows["airports"] = rows["airports"].union(load.placed_airports.select(day, *SPECS["airports"].columns))
    rows["flights"] = flights.select("_day", *SPECS["flights"].columns)
    rows["feed_flights"] = flights
    rows["feed_quarantine"] = load.quarantine.join(due.select("payload_id", "_day").distinct(), "payload_id")
    rows["seed_clashes"] = load.seed_clashes.select(first, "*")
    for number in days:
        begin_load(spark, root, number)
    for name, added in rows.items():
        _write_days(tables[name], added)
    for number in days:
        finish_load(spark, root, number)
    return days


def load_history(spark: SparkSession, tables: dict[str, StoredTable]) -> DataFrame:
    """For each finished load and table: the rows and keys it added, and the rows a reader as of that load sees."""
    days = finished_loads(spark, tables["flights"].root)
    counted, stored = None, []
    for name in LOADED:
        table, key = tables[name], SPECS[name].primary_key
        stored.append((name, table.read(before=0).count()))
        rows = (spark.read.schema(f"{key} long, batch string").parquet(table.batches_path)
                .groupBy(F.col("batch").cast("int").alias("day"))
                .agg(F.count("*").alias("added_rows"), F.min(key).alias("first_id"), F.max(key).alias("last_id"))
                .select(F.lit(name).alias("table_name"), "*"))
        counted = rows if counted is None else counted.union(rows)
    wanted = literal_rows(spark, [(day, name, before) for day in days for name, before in stored],
                          "day int, table_name string, before long")
    so_far = Window.partitionBy("table_name").orderBy("day")  # one row for each load
    return (wanted.join(counted, ["day", "table_name"], "left")
            .withColumn("added_rows", F.coalesce("added_rows", F.lit(0)))
            .select(F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("load_date"), "table_name", "added_rows",
                    "first_id", "last_id", (F.col("before") + F.sum("added_rows").over(so_far)).alias("visible_rows")))
