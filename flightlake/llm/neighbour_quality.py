"""Quality scores from the most similar labelled documents.

A text is described by the shares of its character pairs and by how much of
it is repeated.  A singular value decomposition of labelled texts turns these
terms into latent-semantic vectors.  The labelled vectors go to every task,
which compares each of its documents with all of them and lets the nearest
vote, each with the weight of its similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm import text as T
from flightlake.llm.labelled import labelled_documents

#: Labelled documents that vote, at most: with 64 numbers each they take 1 MB.
MAX_LABELLED = 4000

#: Hashed character pairs, and the length of the latent vectors.
PAIR_TERMS, LATENT = 2048, 64

#: How many neighbours vote, and the power of the similarity that weights them.
NEIGHBOURS, SHARPNESS = 15, 8

_LINE_END = np.arange(256) == 10


def terms(column: pa.Array) -> np.ndarray:
    """One row of unit length per text: character pairs, repeated words and repeated lines; 0 for an empty text."""
    data, bounds = T.utf8_bytes(column)
    count = len(bounds) - 1
    pairs = reduce(np.add, (_pair_counts(data, bounds, start) for start in range(0, max(1, len(data)), T.SLICE_BYTES)))

    starts, ends = T.runs(data, bounds, T.WHITE_SPACE)
    words = np.searchsorted(starts, bounds)
    grams, first = T.window_hashes(T.run_hashes(data, starts, ends), words, 3, short=False)
    text_of = np.searchsorted(words, first, "right").astype(np.uint64)
    again = np.zeros(len(starts) + 2, bool)
    for step in range(3):
        again[first[T.repeats(T.mixed(grams + text_of * np.uint64(0x9E3779B1)))] + step] = True
    line_starts, line_ends = T.runs(data, bounds, _LINE_END)
    lines = np.searchsorted(line_starts, bounds)
    text_of = np.searchsorted(lines, np.arange(len(line_starts)), "right").astype(np.uint64)
    same = T.repeats(T.mixed(T.run_hashes(data, line_starts, line_ends) + text_of * np.uint64(0x9E3779B1)),
                     later_only=True)

    found = np.empty((count, PAIR_TERMS + 2), np.float32)
    found[:, :-2] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    found[:, -2] = T.per_text(again[:len(starts)], words) / np.maximum(np.diff(words), 1)
    found[:, -1] = T.per_text(same, lines) / np.maximum(np.diff(lines), 1)
    return _unit(found)


def _pair_counts(data: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """How often each text has each hashed pair, of the pairs that begin in the block at ``start``."""
    block = data[start:start + T.SLICE_BYTES + 1]
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(np.clip(bounds, start, start + len(block))))
    pair = (block[:-1].astype(np.int64) << 8) + block[1:]
    pair = (pair * 0x9E3779B1 >> 15) & (PAIR_TERMS - 1)
    inside = owner[1:] == owner[:-1]
    return np.bincount(owner[:-1][inside] * PAIR_TERMS + pair[inside],
                       minlength=count * PAIR_TERMS).reshape(count, PAIR_TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Voters:
    """``axes`` maps terms to latent vectors; ``vectors`` and ``good`` are the labelled documents."""

    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The share of the neighbours' votes for good; a text of fewer than two characters gets 0."""
        found = terms(column)
        if not len(self.good):
            return np.where(found.any(axis=1), 0.5, 0.0)
        likeness = _unit(found @ self.axes) @ self.vectors.T
        most = min(NEIGHBOURS, len(self.good))
        near = np.argpartition(-likeness, most - 1, axis=1)[:, :most]
        weights = np.clip(np.take_along_axis(likeness, near, axis=1), 1e-3, 1).astype(np.float64) ** SHARPNESS
        votes = (weights * self.good[near]).sum(axis=1) / weights.sum(axis=1)
        return np.where(found.any(axis=1), np.clip(votes, 0, 1), 0.0)


def learn_voters(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                 most: int = MAX_LABELLED) -> Voters:
    """Latent vectors of at most ``most`` documents with a label in ``quality`` (1 good, 0 bad).

    Without labelled documents every text with two characters scores 0.5.
    """
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            rows = [row.tobytes() for row in terms(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "terms"])

    rows = labelled_documents(docs, labels, "quality", most, usable).mapInArrow(
        describe, "doc_id long, label int, terms binary").groupBy("doc_id").agg(
        F.min("label").alias("label"), F.min("terms").alias("terms")).toArrow().sort_by("doc_id")
    found = np.frombuffer(b"".join(rows.column("terms").to_pylist()), np.float32).reshape(-1, PAIR_TERMS + 2)
    # The right singular vectors are the eigenvectors of the terms' products.
    _, axes = np.linalg.eigh(found.T.astype(np.float64) @ found)
    axes = np.ascontiguousarray(axes[:, :-LATENT - 1:-1].astype(np.float32))
    return Voters(axes, _unit(found @ axes), rows.column("label").to_numpy().astype(np.float64))


def score_documents(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for likely good) of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(shared.value.scores(part.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def keep_good(docs: DataFrame, voters: Voters, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            yield part.filter(pa.array(shared.value.scores(part.column("text")) >= least))

    return docs.mapInArrow(run, docs.schema)
