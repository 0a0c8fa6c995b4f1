"""Importance resampling: draw the documents that read most like a target collection, with some chance in it.

Words and word pairs fall into buckets.  A bucket's gain says how much more
often the target uses it than the documents do, and a document weighs the mean
gain of its features.  A random number for each document (a Gumbel variate,
fixed by its id) is added, so that taking the highest scores draws without
replacement in proportion to the weights.

The lowest score to draw is found by selection, not by sorting: every
partition names the median of the keys it still holds, and the median of these,
weighted by how many keys stand behind each, splits the rest.  At least a
quarter of the keys goes in each pass.  Only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightlake.llm import text as T
from flightlake.operators.sequence import ranked
from flightlake.session import cut_lineage

BUCKETS = 10_000

#: Fewest words of a document that can be drawn, the percentage drawn, and the seed of the random numbers.
LEAST_WORDS, PERCENT, SEED = 20, 25, 7

_KEY = ("_cost", "_id", "_row")


def feature_buckets(data: np.ndarray, bounds: np.ndarray, more: bool, buckets: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each feature, the text it is in, and the number of words of each text.

    Features are the words and the pairs of neighbouring words joined by a
    blank; ``more`` says that the first word was counted before.
    """
    data = T.LOWER[data]
    starts, ends = T.runs(data, bounds, T.PUNCTUATION)
    words = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
    single = T.run_crc32(data, starts, ends)
    paired = np.flatnonzero(owner[1:] == owner[:-1])
    blank = np.array([32], np.uint8)
    with_blank = T.run_crc32(blank, np.zeros(len(paired), np.int64), np.ones(len(paired), np.int64), single[paired])
    double = T.run_crc32(data, starts[paired + 1], ends[paired + 1], with_blank)
    new = int(more and len(single) > 0)
    count = np.diff(words)
    count[0] -= new
    return (np.concatenate([single[new:], double]) % np.uint32(buckets),
            np.concatenate([owner[new:], owner[paired]]), count)


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, pieces in T.in_pieces(batches, T.PUNCTUATION):
            for data, bounds, more in pieces:
                total += np.bincount(feature_buckets(data, bounds, more, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket int, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row a bucket
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier the target is to use each bucket, rounded down."""
    buckets, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row, with the columns ``carry`` of ``docs``."""
    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       *[F.col(name).alias(f"_carried_{name}") for name in carry])
    names = ("n_words", "n_features", "weight")
    schema = StructType([f for f in kept.schema if f.name != "text"] + [StructField(n, LongType()) for n in names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pieces in T.in_pieces(batches, T.PUNCTUATION):
            words, features, gained = (np.zeros(rows.num_rows, np.int64) for _ in range(3))
            for data, bounds, more in pieces:
                bucket, owner, count = feature_buckets(data, bounds, more, len(gains))
                words += count
                features += np.bincount(owner, minlength=rows.num_rows)
                np.add.at(gained, owner, gains[bucket])
            weight = np.where(features > 0, gained // np.maximum(features, 1), 0)
            rest = [name for name in rows.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([rows.column(n) for n in rest] + [pa.array(x) for x in (words, features, weight)],
                                             rest + list(names))

    return kept.mapInArrow(run, schema)


def chance(seed: int = SEED) -> Column:
    """Thousand times a Gumbel variate, rounded down, fixed by ``doc_id`` and the seed; a null id counts as empty."""
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
                                                ).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296))).cast("long")


def _median(keys: np.ndarray) -> list | None:
    """The middle one of rows of numbers that are in order."""
    return keys[len(keys) // 2].tolist() if len(keys) else None


def _weighted_median(medians: list[tuple[list, int]]) -> list | None:
    """The least key with at least half of all weight at or below it."""
    held = sorted((key, weight) for key, weight in medians if key is not None)
    half, passed = sum(weight for _, weight in held) / 2, 0
    for key, weight in held:
        passed += weight
        if passed >= half:
            return key
    return None


def _split(keys: DataFrame, pivot: list | None) -> list[tuple[int, list | None, int, list | None]]:
    """For each partition: how many keys lie below the pivot and their median, and the same above it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.column_stack([b.column(i).to_numpy() for i in range(3)]) for b in batches if b.num_rows]
        held = np.concatenate(parts) if parts else np.zeros((0, 3), np.int64)
        below = np.zeros(len(held), bool)
        equal = np.full(len(held), pivot is not None)
        for i, value in enumerate(pivot or []):
            below |= equal & (held[:, i] < value)
            equal &= held[:, i] == value
        low, high = held[below], held[~below & ~equal]
        yield pa.RecordBatch.from_arrays(
            [pa.array([len(low)]), pa.array([_median(low)], pa.list_(pa.int64())),
             pa.array([len(high)]), pa.array([_median(high)], pa.list_(pa.int64()))], ["low", "low_mid", "high", "high_mid"])

    return [tuple(r) for r in keys.mapInArrow(
        run, "low long, low_mid array<long>, high long, high_mid array<long>").collect()]


def _up_to(key: list) -> Column:
    """Whether the key columns of a row are at or below ``key``."""
    a, b, c = (F.col(name) for name in _KEY)
    return (a < key[0]) | ((a == key[0]) & ((b < key[1]) | ((b == key[1]) & (c <= key[2]))))


def key_at(keys: DataFrame, place: int) -> list:
    """The ``place``-th least (from 1) of distinct keys, rows of three whole numbers that lie in order in each partition.

    One small row for each partition comes to the driver in a pass.  When
    three quarters of the stored keys are out, the rest is stored anew.
    """
    parts = _split(keys, None)
    stored = left = sum(row[2] for row in parts)
    pivot, before = _weighted_median([(mid, n) for _, _, n, mid in parts]), 0
    while True:
        parts = _split(keys, pivot)
        low = sum(row[0] for row in parts)
        if before + low + 1 == place:
            return pivot
        if place <= before + low:
            keys, left = keys.where(_up_to(pivot) & (F.col("_row") != pivot[2])), low
            pivot = _weighted_median([(mid, n) for n, mid, _, _ in parts])
        else:
            keys, left, before = keys.where(~_up_to(pivot)), left - low - 1, before + low + 1
            pivot = _weighted_median([(mid, n) for _, _, n, mid in parts])
        if left * 4 <= stored:
            fewer = max(1, len(parts) * left // stored)
            keys, stored = cut_lineage(keys.coalesce(fewer).sortWithinPartitions(*_KEY)), left


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` with its weight, its score and its ``rank`` if it is drawn.

    ``target`` has a column ``text``.  Of the rows with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, those with the
    highest scores; of equal scores the smaller ``doc_id`` goes first (null
    before all), and of rows with equal ids any.  Null and empty texts weigh 0.
    Rows that are not drawn have a null rank.  ``carry`` names columns of
    ``docs`` to return as well, such as the text.
    """
    gains = bucket_gains(count_buckets(docs, buckets), count_buckets(target, buckets))
    scored = weigh_documents(docs, gains, carry).withColumn("score", F.col("weight") + chance(seed))
    scored = cut_lineage(scored.withColumns({
        "_cost": -F.col("score"), "_id": F.coalesce("doc_id", F.lit(-1 << 63)), "_row": F.monotonically_increasing_id(),
    }).sortWithinPartitions(*_KEY))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    names = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    carried = [F.col(f"_carried_{name}").alias(name) for name in carry]
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(*names, *carried)
    wins = able & _up_to(key_at(scored.where(able).select(*_KEY), drawn))
    winners = ranked(scored.where(wins), list(_KEY), "rank")
    return winners.select(*names, *carried).union(
        scored.where(~wins).withColumn("rank", F.lit(None).cast("long")).select(*names, *carried))
