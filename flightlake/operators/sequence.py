"""Gapless, ordered surrogate keys without a single-partition window.

A table's new ids must continue after its largest stored id and follow a
given order with no gaps, whatever the partitioning.  A global
``row_number()`` would pull every row into one task; instead the rows are
range-partitioned and sorted on the order, each row takes its position in its
range, and the range sizes (one number per partition) give the offsets.  The
positions are checkpointed so that a retried task sees exactly the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.session import cut_lineage, literal_rows

_POSITION = "_range_position"
_BUCKET = "_range_bucket"
_BASE = "_range_base"

#: ``monotonically_increasing_id`` holds the partition above this many bits and the position in it below.
_POSITION_BITS = 33


def max_id(df: DataFrame, column: str) -> int:
    """Largest value of ``column``, 0 for an empty table or all nulls."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def ranked(df: DataFrame, order: list[str | Column], name: str, start: int = 0,
           buckets: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order (unique per row); ties would be numbered
    in an undefined order.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn(_POSITION, F.monotonically_increasing_id()))
    bucket = F.shiftright(_POSITION, _POSITION_BITS).cast("int")
    sizes = sorted((r[0], r[1]) for r in ranges.groupBy(bucket).count().collect())
    offsets, running = [], 0
    for number, size in sizes:
        offsets.append((number, running))
        running += size
    base = literal_rows(spark, offsets, f"{_BUCKET} int, {_BASE} long")
    # At most one row per range partition: a bounded broadcast.
    position = F.col(_POSITION).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (ranges.withColumn(_BUCKET, bucket).join(F.broadcast(base), _BUCKET)
            .withColumn(name, F.lit(start + 1) + F.col(_BASE) + position)
            .drop(_POSITION, _BUCKET, _BASE))
