"""What changed between two copies of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """``row_id``, ``change`` ('added', 'removed' or 'changed') and ``changed_columns`` of each row that differs.

    Rows match by ``key``, and rows repeated in full count once.  Null equals
    null, and text compares exactly.  Both copies have the same columns.  The
    rows of both meet in one aggregation by key, which drops repeated rows
    before the shuffle.
    """
    columns = [c for c in earlier.columns if c != key]
    both = earlier.select(key, F.struct(*columns).alias("before"), F.lit(None).alias("after")).union(
        later.select(key, F.lit(None), F.struct(*columns)))
    met = both.groupBy(F.col(key).alias("row_id")).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns]))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed"))
    return met.select("row_id", change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")).where(
        "change != 'changed' or size(changed_columns) > 0")


def snapshot_changes(earlier: dict[str, DataFrame], later: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``table_changes`` of every table in ``keys`` (name to primary key), with its ``table_name`` in front."""
    return reduce(DataFrame.unionByName, [
        table_changes(earlier[name], later[name], key).select(F.lit(name).alias("table_name"), "*")
        for name, key in keys.items()])
