"""A profile of every column in a storage zone."""

from __future__ import annotations

from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.session import literal_rows
from flightlake.sources.zone import list_zone

PROFILE = "rows long, nulls long, distinct_values double, min_value string, max_value string, top_value string, top_count long"


def _as_text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):  # in UTC, whatever the session's zone
        seconds = (F.unix_micros(value).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        value = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return value.cast("string")


def column_profiles(table: DataFrame) -> DataFrame:
    """``column_name`` and the PROFILE columns of each column of ``table`` that has rows.

    Columns of one type are counted together, value by value, so all figures
    are exact.  A frequent value is reduced before the shuffle, and each scan
    reads only its columns.  Maps have no order and are profiled as text.
    """
    columns = [(f.name, f.dataType) for f in table.schema]
    profiles = []
    for _, same in groupby(sorted(columns, key=lambda c: c[1].simpleString()), key=lambda c: c[1].simpleString()):
        same = list(same)
        kind = same[0][1]
        is_map = isinstance(kind, T.MapType)
        values = table.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"),
                     (F.col(f"`{name}`").cast("string") if is_map else F.col(f"`{name}`")).alias("value"))
            for name, _ in same])).alias("v")).select("v.*")
        counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        has = F.col("value").isNotNull()
        profile = counted.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~has, F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").cast("double").alias("distinct_values"), F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min_by(F.struct("value", "n"), F.when(has, F.struct(-F.col("n"), "value"))).alias("top"))
        text = [_as_text(F.col(c), kind).alias(a) for c, a in (
            ("min_value", "min_value"), ("max_value", "max_value"), ("top.value", "top_value"))]
        profiles.append(profile.select("column_name", "rows", "nulls", "distinct_values", *text,
                                       F.coalesce("top.n", F.lit(0)).alias("top_count")))
    return reduce(DataFrame.unionByName, profiles)


def profile_zone(spark: SparkSession, zone: str) -> DataFrame:
    """One row per table directory of ``zone`` and column, also for tables without rows."""
    tables = {r.table_name: spark.read.parquet(r.path) for r in list_zone(spark, zone).collect()}
    names = literal_rows(spark, [(n, c) for n, t in tables.items() for c in t.columns], "table_name string, column_name string")
    if not tables:
        return names.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(PROFILE)])
    found = reduce(DataFrame.unionByName, [
        column_profiles(t).select(F.lit(n).alias("table_name"), "*") for n, t in tables.items()])
    return names.join(found, ["table_name", "column_name"], "left").fillna(
        0, ["rows", "nulls", "distinct_values", "top_count"])
