"""Packing by cutting-stock column generation over the histogram of piece lengths.

Documents are cut into pieces of at most one sequence.  Which lengths go
together is decided on the histogram alone, whose size the capacity bounds: a
linear program chooses how often to use each pattern of lengths, and a
knapsack over the current prices proposes new patterns until none would help.
The rounded patterns are then dealt to the pieces by their rank within their
length, so no task ever sees more than its own share of the pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlake.operators.sequence import ranked
from flightlake.session import cut_lineage

CAPACITY = 4096

#: Length classes of the linear program; a piece counts as the longest length in its class.
CLASSES = 200

#: The search for patterns ends within this share of the lower bound on the number of sequences.
GAP = 0.002


def length_classes(lengths: np.ndarray, counts: np.ndarray, most: int = CLASSES) -> np.ndarray:
    """Which lengths end a class, so that rounding up to them adds as few tokens as merging one by one allows."""
    ends, held = list(map(int, lengths)), list(map(int, counts))
    cost = np.array([n * (b - a) for n, a, b in zip(held, ends, ends[1:])] + [np.inf])
    ends, held = np.array(ends), np.array(held)
    while len(ends) > most:
        i = int(np.argmin(cost))
        held[i + 1] += held[i]
        ends, held, cost = np.delete(ends, i), np.delete(held, i), np.delete(cost, i)
        if i < len(ends) - 1:
            cost[i] = held[i] * (ends[i + 1] - ends[i])
    return ends


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """How many pieces of each size fill one sequence at the highest total price (unbounded knapsack)."""
    # Only sizes that beat every smaller one can be part of a best filling.
    order = np.argsort(sizes)
    useful = order[prices[order] > np.maximum.accumulate(np.concatenate([[1e-12], prices[order][:-1]]))]
    pattern = np.zeros(len(sizes), np.int64)
    if not len(useful):
        return pattern, 0.0
    # best[i] is the highest price for each capacity with the first i sizes alone.
    best = np.zeros((len(useful) + 1, capacity + 1))
    for i, (size, price) in enumerate(zip(sizes[useful], prices[useful])):
        rows = -(-(capacity + 1) // size)
        # Capacities that differ by whole pieces stand in one column, less the price of those pieces.
        steps = np.full(rows * size, -np.inf)
        steps[:capacity + 1] = best[i]
        paid = price * np.arange(rows)[:, None]
        best[i + 1] = (np.maximum.accumulate(steps.reshape(rows, size) - paid) + paid).ravel()[:capacity + 1]
    room = capacity
    for i in range(len(useful) - 1, -1, -1):
        size, price = int(sizes[useful[i]]), prices[useful[i]]
        while room >= size and best[i, room] < best[i + 1, room] - 1e-12:
            pattern[useful[i]] += 1
            room -= size
    return pattern, float(prices @ pattern)


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by elimination, without the threads of a linear algebra library, which can block beside a JVM."""
    size = len(matrix)
    work = np.hstack([matrix, np.eye(size)])
    for i in range(size):
        pivot = i + int(np.abs(work[i:, i]).argmax())
        work[[i, pivot]] = work[[pivot, i]]
        work[i] /= work[i, i]
        others = work[:, i].copy()
        others[i] = 0
        work -= np.outer(others, work[i])
    return work[:, size:]


def generate_columns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often the linear program uses each, by the revised simplex method.

    The start uses one size per pattern.  Each step prices a new pattern by
    knapsack and swaps it for the one that runs out first.
    """
    fits = capacity // sizes
    patterns = np.diag(fits).astype(float)
    inverse, used = np.diag(1.0 / fits), demand / fits
    bound = demand @ sizes / capacity
    least, gained = used.sum(), 0
    for step in range(40 * len(sizes)):
        if used.sum() < least * (1 - 1e-4):
            least, gained = used.sum(), step
        elif step - gained > len(sizes):  # swaps that change next to nothing could go on for long
            break
        # Rounding costs more than one sequence, so a small table needs no closer answer.
        if used.sum() <= max(bound * (1 + gap), bound + 1):
            break
        prices = inverse.sum(axis=0)
        pattern, value = best_pattern(sizes, prices, capacity)
        bound = max(bound, demand @ prices / max(value, 1.0))
        if value <= 1 + 1e-9:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1.0), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        patterns[out] = pattern
        if step % 200 == 199:  # keeps rounding errors small
            inverse = inverted(patterns.T)
            used = np.maximum(inverse @ demand, 0)
        else:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
    return patterns.astype(np.int64), used


def fill_rest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns for what rounding down has left: the longest piece first, then the longest that still fits."""
    found = []
    left = left.copy()
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in range(len(sizes) - 1, -1, -1):
            n = min(int(left[i]), room // int(sizes[i]))
            pattern[i], room = n, room - n * int(sizes[i])
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        found.append((pattern, times))
    return found


@dataclass(frozen=True)
class Plan:
    """``ends``: the classes' longest lengths; ``uses``: one row per class and pattern that holds it."""

    ends: np.ndarray
    uses: pd.DataFrame
    sequences: int


def plan_patterns(histogram: dict[int, int], capacity: int = CAPACITY, classes: int = CLASSES) -> Plan:
    """Decide how many sequences take which lengths; every piece of the histogram has a place."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths], np.int64)
    ends = length_classes(lengths, counts, classes)
    demand = np.bincount(np.searchsorted(ends, lengths), counts, len(ends)).astype(np.int64)
    patterns, used = generate_columns(ends, demand.astype(float), capacity)
    left, chosen = demand.copy(), []
    for i in np.argsort(-used):
        held = patterns[i] > 0
        times = min(int(used[i] + 1e-6), int((left[held] // patterns[i][held]).min()))
        if times > 0:
            chosen.append((patterns[i], times))
            left -= times * patterns[i]
    chosen += fill_rest(ends, left, capacity)
    rows, first, dealt = [], 0, np.zeros(len(ends), np.int64)
    for pattern, times in chosen:
        for i in np.flatnonzero(pattern):
            rows.append((int(i), int(dealt[i]), int(pattern[i]), first))
            dealt[i] += times * pattern[i]
        first += times
    return Plan(ends, pd.DataFrame(rows, columns=["class", "from_rank", "each", "first_sequence"]), first)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, classes: int = CLASSES) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, the place of each within its sequence, without gaps.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` from 1 to ``capacity``;
    further columns are kept.  Repeated rows are pieces of their own.  An empty
    table gives an empty one.  The histogram that goes to Spark's driver has at
    most ``capacity`` rows, and the plan that comes back a few thousand.
    """
    pieces = cut_lineage(pieces)
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not histogram:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    plan = plan_patterns(histogram, capacity, classes)
    uses = plan.uses
    lengths = np.array(sorted(histogram))
    class_of = np.searchsorted(plan.ends, lengths)
    sizes = np.bincount(class_of, [histogram[n] for n in lengths], len(plan.ends)).astype(np.int64)
    class_start = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    # Pieces are ranked by length, so each class and each pattern's share of it is a run of ranks.
    from_rank = uses["from_rank"].to_numpy() + class_start[uses["class"]]
    order = np.argsort(from_rank)
    from_rank, each, first = from_rank[order], uses["each"].to_numpy()[order], uses["first_sequence"].to_numpy()[order]

    @F.pandas_udf("long")
    def sequence(rank: pd.Series) -> pd.Series:
        at = np.searchsorted(from_rank, rank.to_numpy(), "right") - 1
        return pd.Series(first[at] + (rank.to_numpy() - from_rank[at]) // each[at])

    placed = ranked(pieces, ["length", "doc_id", "start"], "_rank", start=-1).withColumn("sequence_id", sequence("_rank"))
    before = Window.partitionBy("sequence_id").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).drop("_rank")
