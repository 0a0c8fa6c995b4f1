"""Token ids as training input: pieces of documents, packed id rows, segment ends and positions.

Each task packs the documents it reads, in windows of bounded size, so the
ids never cross the network.  Within a window the longest piece goes first,
into the sequence with the least room that still takes it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import bpe
from flightlake.llm import text as T

CAPACITY = 4096

#: The id that closes each document, and the id that fills the rest of a sequence.
END_ID, PAD_ID = 2, 0

#: Ids that are packed together, 16 MB; a longer document is a window of its own.
WINDOW_TOKENS = 4 << 20

#: Packed sequences that a task hands on at once.
SEQUENCES_OUT = 128

_ID_BYTES = 4


_PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]


def _pieces(batches: Iterable[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """The pieces of the documents in ``batches``, as :func:`cut_into_pieces` describes them."""
    encode, end, step = bpe.encoder(path).encode, np.array([end_id], "<u4").tobytes(), capacity * _ID_BYTES
    for part in T.text_slices(batches):
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            ids = encode(text) + end
            for at in range(0, len(ids), step):
                piece = ids[at:at + step]
                rows.append((doc_id, at // _ID_BYTES, len(piece) // _ID_BYTES, zlib.crc32(piece),
                             len(ids) // _ID_BYTES, piece))
        *numbers, ids = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in numbers] + [pa.array(ids, pa.binary())], _PIECE)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def cut_into_pieces(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY,
                    end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; the pieces of a document hold each of its ids once.

    Every document, an empty or null one too, ends with ``end_id``.  Returns
    ``doc_id``, ``start`` (ids before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens`` and, if asked for, ``ids`` as little-endian unsigned 32-bit
    integers.  Repeated rows are cut each.
    """
    path = path or bpe.default_vocabulary()
    names = _PIECE if with_ids else _PIECE[:-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches, path, capacity, end_id):
            yield pieces.select(names)

    return _texts(docs).mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids)


class RoomTree:
    """A segment tree over the free room of sequences: which is the least room of at least some length?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        at = self.leaves + room
        while at:
            self.held[at] += by
            at >>= 1

    def least(self, length: int) -> int:
        """The least room of at least ``length`` that a sequence has, or -1."""
        held, at = self.held, self.leaves + length
        if held[at]:
            return length
        while at > 1:
            if not at & 1 and held[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if held[2 * at] else 2 * at + 1
                return at - self.leaves
            at >>= 1
        return -1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """The pieces of each sequence, by their place in ``lengths``, longest first."""
    rooms, tree = defaultdict(list), RoomTree(capacity)
    sequences: list[list[int]] = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least(lengths[piece])
        if room < 0:
            room = capacity
            at = len(sequences)
            sequences.append([])
        else:
            at = rooms[room].pop()
            tree.change(room, -1)
        sequences[at].append(piece)
        left = room - lengths[piece]
        if left:
            rooms[left].append(at)
            tree.change(left, 1)
    return sequences


def packed_rows(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY,
                end_id: int = END_ID, pad_id: int = PAD_ID, window: int = WINDOW_TOKENS) -> DataFrame:
    """One row per packed sequence, with everything a trainer reads.

    ``ids``: ``capacity`` little-endian unsigned 32-bit integers, ``pad_id``
    after the last segment; a table of these rows is the id matrix.
    ``segment_ends``: 0 and the end of each segment (cumulative lengths).
    ``positions``: ``capacity`` little-endian unsigned 16-bit integers that
    start again at 0 with each segment and in the padding.
    ``doc_ids`` and ``starts``: each segment's document and the ids of it that
    lie before the segment.  ``sequence_id`` is unique.

    Long documents are split, nothing is dropped; an empty or null text is a
    segment that holds only ``end_id``; repeated rows are packed each.
    """
    if capacity > 1 << 16:
        raise ValueError("positions have 16 bits")
    path = path or bpe.default_vocabulary()

    def pack(rows: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        sequences = best_fit_decreasing([len(r[2]) // _ID_BYTES for r in rows], capacity)
        for at in range(0, len(sequences), SEQUENCES_OUT):
            yield filled(rows, sequences[at:at + SEQUENCES_OUT])

    def filled(rows: list[tuple[int, int, bytes]], sequences: list[list[int]]) -> pa.RecordBatch:
        out = []
        for pieces in sequences:
            lengths = np.array([len(rows[i][2]) // _ID_BYTES for i in pieces])
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = np.full(capacity, pad_id, "<u4")
            ids[:ends[-1]] = np.frombuffer(b"".join(rows[i][2] for i in pieces), "<u4")
            first = np.repeat(np.append(ends[:-1], ends[-1]), np.append(lengths, capacity - ends[-1]))
            out.append(([rows[i][0] for i in pieces], [rows[i][1] for i in pieces], ids.tobytes(), ends,
                        (np.arange(capacity) - first).astype("<u2").tobytes()))
        kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)],
                                          ["doc_ids", "starts", "ids", "segment_ends", "positions"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []
        size = 0
        # Encoding and packing share a Python worker, so a task holds one vocabulary and the ids stay where they are.
        for batch in _pieces(batches, path, capacity, end_id):
            for row in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "start", "ids"))):
                rows.append(row)
                size += len(row[2])
                if size >= window * _ID_BYTES:
                    yield from pack(rows)
                    rows, size = [], 0
        if rows:
            yield from pack(rows)

    return (_texts(docs).mapInArrow(run, "doc_ids array<long>, starts array<long>, ids binary, segment_ends array<int>, "
                             "positions binary")
            .select(F.monotonically_increasing_id().alias("sequence_id"), "*"))
