"""Whole texts as byte arrays: slices of bounded size, words, lines and their hashes.

The functions here work on the UTF-8 buffer behind an Arrow string column, so
a batch of texts is handled by a few numpy passes instead of a loop per word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one numpy pass works on; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: ASCII characters other than letters and digits; all bytes of other characters belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Maps A to Z to a to z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of at most ``limit`` text bytes, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts, with the end last; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def in_pieces(batches: Iterable[pa.RecordBatch], separators: np.ndarray, column: str = "text",
              limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[np.ndarray, np.ndarray, bool]]]]:
    """Rows with the bytes of their texts, a long text in pieces, so that memory stays bounded.

    Each piece is (bytes, where each text starts with the end last, whether it
    goes on with a text begun before).  Texts are cut only between words, and
    a piece that goes on starts with the last word of the one before it.
    """
    for rows in text_slices(batches, column, limit):
        data, bounds = utf8_bytes(rows.column(column))
        yield rows, _pieces(data, bounds, separators, limit)


def _pieces(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, limit: int):
    if len(bounds) != 2 or len(data) <= limit:
        yield data, bounds, False
        return
    start, end, step = 0, 0, 1 << 12
    while end < len(data):
        more = start > 0 or end > 0
        end = max(end + 1, start + limit)
        while end < len(data) and not separators[data[end:end + step]].any():
            end += step
        end = min(len(data), end + int(separators[data[end:end + step]].argmax())) if end < len(data) else len(data)
        yield data[start:end], np.array([0, end - start]), more
        back = separators[data[start:end]][::-1]
        blank = int(back.argmin())
        length = int(back[blank:].argmax())
        start = end - blank - length if length else start


def runs(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs without separators; no run crosses from text to text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (first[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (first[1:] | ~inside[2:])) + 1
    return starts, ends


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them serves as a hash."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _power(name: str, base: int, count: int) -> np.ndarray:
    if len(_powers[name]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base & _MASK, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, wherever the run lies (a polynomial by prefix sums).

    Runs are in order and do not overlap.  They are hashed in blocks of at most
    SLICE_BYTES, so a very long text needs little memory beside its own.
    """
    found, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, first + SLICE_BYTES, "right")))
        block = data[first:ends[stop - 1]]
        if len(block) > SLICE_BYTES:
            found[at] = _long_run(block)
        else:
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[block] * _power("up", _BASE, len(block) + 1)[:len(block)], out=sums[1:])
            back = _power("down", pow(_BASE, -1, 1 << 64), len(block) + 1)
            here = starts[at:stop] - first
            found[at:stop] = (sums[ends[at:stop] - first] - sums[here]) * back[here]
        at = stop
    return mixed(found)


def _long_run(run: np.ndarray) -> np.uint64:
    total = 0
    for start in range(0, len(run), SLICE_BYTES):
        part = run[start:start + SLICE_BYTES]
        value = (_BYTE_VALUES[part] * _power("up", _BASE, len(part) + 1)[:len(part)]).sum()
        total += int(value) * pow(_BASE, start, 1 << 64)
    return np.uint64(total & _MASK)


def run_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """The unsigned CRC-32 of the bytes of each run, going on from the checksums ``before``."""
    sizes = ends - starts
    order = np.argsort(np.minimum(sizes, 65535).astype(np.uint16), kind="stable")[::-1]
    at, ordered = starts[order], sizes[order]
    state = ~np.broadcast_to(np.asarray(before, np.uint32), len(starts))[order]
    together = 64  # the few longer runs go one by one
    for step in range(min(together, int(ordered[0]) if len(order) else 0)):
        n = len(order) - int(np.searchsorted(ordered[::-1], step, "right"))
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + step]) & 255] ^ (state[:n] >> 8)
    for i in range(len(order) - int(np.searchsorted(np.minimum(ordered, 65535)[::-1], together, "right"))):
        state[i] = ~np.uint32(zlib.crc32(data[at[i] + together:at[i] + ordered[i]].tobytes(), int(~state[i])))
    found = np.empty(len(order), np.uint32)
    found[order] = ~state
    return found


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int, short: bool = True
                  ) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first words) of all windows of ``size`` consecutive words of one text.

    ``bounds`` says where each text's words start.  A text with fewer words
    has one window of all its words if ``short`` is set, else none.
    """
    count = len(words)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(count)
    hashes = np.zeros(count, np.uint64)
    factor = 1
    for step in range(size):
        hashes[:max(0, count - step)] += np.where(at[:max(0, count - step)] + step < ends[:max(0, count - step)],
                                                  words[step:] * np.uint64(factor), np.uint64(0))
        factor = (factor * 0xD6E8FEB86659FD93 + 0x1234567) & _MASK | 1
    keep = at + size <= ends
    if short:
        lone = bounds[:-1][(np.diff(bounds) > 0) & (np.diff(bounds) < size)]
        keep[lone] = True
    first = np.flatnonzero(keep)
    return mixed(hashes[first]), first


def repeats(keys: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which keys occur more than once; with ``later_only``, all but the first of each."""
    found = np.zeros(len(keys), bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, given where each text starts in them."""
    if len(bounds) == 2:
        return np.array([values[bounds[0]:bounds[1]].sum(dtype=np.int64)])
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
