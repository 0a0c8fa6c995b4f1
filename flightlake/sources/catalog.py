"""The operational tables as a namespace of Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.spec import OPERATIONAL


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def create_tables(spark: SparkSession, namespace: str, location: str | None = None, specs=tuple(OPERATIONAL)) -> None:
    """Creates ``namespace`` and an empty table with its declared column types for each spec.

    If one of the tables exists, nothing is created and the job fails.
    ``location`` is the folder of a new namespace; by default it is in the
    session's warehouse.
    """
    taken = [s.name for s in specs if spark.catalog.tableExists(_quoted(namespace, s.name))]
    if taken:
        raise ValueError(f"{namespace} already has {', '.join(taken)}")
    place = " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(namespace)}{place}")
    for spec in specs:
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE {_quoted(namespace, spec.name)} ({columns}) USING parquet")


def first_load(spark: SparkSession, namespace: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Appends ``tables`` by column name and tells for every column what the table declares and now holds."""
    parts = []
    for name, rows in tables.items():
        stored = spark.table(_quoted(namespace, name))
        fields, before = stored.schema.fields, stored.count()
        rows.select(*[f.name for f in fields]).write.insertInto(_quoted(namespace, name))
        counts = spark.table(_quoted(namespace, name)).agg(*[F.count(f.name).alias(f.name) for f in fields])
        parts.append(counts.select(F.explode(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(at).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(before).cast("long").alias("created_rows"),
            F.col(f.name).alias("loaded_values")) for at, f in enumerate(fields, 1)])).alias("c")).select("c.*"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
