"""Every version of rows that updates replace, with the time each version held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.sequence import ranked


def row_versions(states: DataFrame, key: list[str], order: str, since: str, values: list[str]) -> DataFrame:
    """``key``, ``version`` (from 1), ``valid_from``, ``valid_to`` and ``values`` of each state unlike the one before.

    ``states`` holds whole rows, several per key; ``order`` tells them apart
    and is null for the first.  ``since`` is the time at which a state arrived.
    Null equals null.  All states are numbered in the order of key and
    ``order``, range by range, and each meets its neighbour by number.  So a row
    with a third of all updates is spread over many tasks.
    """
    row = F.struct(*values)
    placed = ranked(states.select(*key, order, since, row.alias("_row")), [*key, F.col(order).asc_nulls_first()], "_place")
    before = placed.select(*[F.col(k).alias(f"_{k}") for k in key], (F.col("_place") + 1).alias("_place"),
                           F.col("_row").alias("_before"))
    same_key = F.lit(True)
    for k in key:
        same_key &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    started = placed.join(before, "_place", "left").where(
        F.col("_before").isNull() | ~same_key | ~F.col("_row").eqNullSafe(F.col("_before"))).select(
        *key, order, since, "_row", (F.col("_before").isNull() | ~same_key).alias("_first"))

    versions = ranked(started, [*key, F.col(order).asc_nulls_first()], "_place")
    after = versions.where("not _first").select((F.col("_place") - 1).alias("_place"), F.col(since).alias("valid_to"))
    firsts = versions.where("_first").select(*key, F.col("_place").alias("_start"))
    return versions.join(after, "_place", "left").join(firsts, key).select(
        *key, (F.col("_place") - F.col("_start") + 1).cast("int").alias("version"),
        F.when(~F.col("_first"), F.col(since)).alias("valid_from"), "valid_to", "_row.*")
