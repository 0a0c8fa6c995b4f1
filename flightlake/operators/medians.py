"""Exact medians of groups of any size, without a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.sequence import ranked


def exact_medians(rows: DataFrame, group: list[str], value: str, key: str) -> DataFrame:
    """``group`` columns and ``median`` of the whole-number column ``value``, the mean of the middle two if there are two.

    All rows are numbered in the order of group and value (``key`` settles
    ties), range by range.  A group is then a span of numbers, and its middle
    one or two are looked up by number; no task ever holds a whole group.
    Rows without a value do not count.
    """
    placed = ranked(rows.where(F.col(value).isNotNull()).select(*group, value, key), [*group, value, key], "_place")
    spans = placed.groupBy(*group).agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    middle = spans.select(*group, F.explode(F.array_distinct(F.array(
        F.col("_first") + F.floor((F.col("_size") - 1) / 2), F.col("_first") + F.floor(F.col("_size") / 2)))).alias("_place"))
    return placed.select("_place", value).join(middle, "_place").groupBy(*group).agg(F.avg(value).alias("median"))
