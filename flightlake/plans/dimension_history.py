"""The history of airlines, airports, aircraft types and aircrafts, from their stored rows and corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.changes import distinct_updates
from flightlake.operators.versions import row_versions
from flightlake.spec import SPECS

KEY = ["table_name", "row_id"]


def dimension_history(tables: dict[str, tuple[DataFrame, DataFrame]], columns: list[str]) -> DataFrame:
    """One row per version of each row of ``tables``: name to stored rows and updates.

    The stored row is version 1.  An update starts a new version if it changes
    any attribute.  Updates that name no stored row do nothing.  ``columns``
    are the attributes of all tables; those that a table lacks are null.
    """
    states = []
    for name, (stored, updates) in tables.items():
        key = SPECS[name].primary_key
        attributes = [c for c in columns if c in stored.columns and c != key]
        known = distinct_updates(updates).join(stored.select(key), key, "left_semi")
        first = stored.withColumns({"seq": F.lit(None).cast("long"), "received_at": F.lit(None).cast("timestamp")})
        states += [rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "seq", "received_at", *attributes)
                   for rows in (first, known)]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), states)
    return row_versions(merged, KEY, "seq", "received_at", list(columns))
