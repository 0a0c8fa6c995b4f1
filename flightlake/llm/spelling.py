"""Spelling variants: words of a corpus that differ by one character, found by tiles of code-point matrices.

Words lie in padded matrices, once from the left and once from the right.  A
tile compares a block of words with another one and counts, for every pair,
how many characters agree from the front and from the back.  Two words are
one edit apart if both counts together reach the longer length minus one.

A single edit leaves most of a word as it was, so only words that agree in
their first, last or outer characters have to meet in a tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import text as T
from flightlake.llm.jaccard_join import in_blocks, whole_comparisons
from flightlake.session import cut_lineage

#: Shortest word that counts, occurrences that it needs, and how many times as frequent its usual form must be.
LEAST_LENGTH, LEAST_TIMES, FORM_FACTOR = 7, 2, 10

#: Words in a block, words along a tile's shorter side, and characters that a tile's shorter side holds.
BLOCK_WORDS, TILE_WORDS, TILE_CHARS = 2048, 128, 1 << 16

# Letters are A to Z, a to z and U+00C0 to U+00FF, which are the byte C3 and one more.
_LATIN = 0xC3
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of letters in the bytes of all texts, and which bytes lie in them."""
    lead = data == _LATIN
    inside = _ASCII_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    starts, ends = T.runs(inside.view(np.uint8), bounds, np.arange(256) == 0)
    return starts, ends, inside


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``, for words long and frequent enough.

    Words are the longest runs of ASCII letters and U+00C0 to U+00FF, with A
    to Z in lower case.  Null texts have no words; repeated rows count each
    time; other columns are not read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in T.in_pieces(batches, _SEPARATORS):
            for data, bounds, more in pieces:
                starts, ends, inside = letter_runs(data, bounds)
                if more:  # what stands before the first separator was counted with the piece before
                    again = int(np.searchsorted(starts, _first_run_end(data)))
                    inside[:starts[again] if again < len(starts) else len(data)] = False
                    starts, ends = starts[again:], ends[again:]
                offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
                letters = T.LOWER[data[inside]]
                words = pa.Array.from_buffers(pa.large_string(), len(starts),
                                              [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
                counts = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), least_length)))
                yield pa.RecordBatch.from_arrays(
                    [counts.field("values").cast(pa.string()), counts.field("counts").cast(pa.int64())], ["word", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times))


def _first_run_end(data: np.ndarray) -> int:
    separated = _SEPARATORS[data]
    start = int(separated.argmin())
    length = int(separated[start:].argmax())
    return start + length if length else len(data)


def _meeting_places(words: DataFrame) -> DataFrame:
    """For each word the keys under which it meets all words that are one edit away.

    In a pair whose longer word has m characters, either the first u agree,
    or the last u, or the first and last m - u.  A word is the longer one of
    pairs with m its length, and the shorter one with m one more.
    """
    # Key: m above, then a hash, then in the last two bits which characters it stands for.
    size = F.length("word")
    places = []
    for long in (True, False):
        m = size if long else size + 1
        u = F.floor((2 * m + 1) / 3).cast("int")
        first, last = F.lit(1), F.lit(None)
        parts = [F.substring("word", first, u), F.substring("word", size - u + 1, u),
                 F.concat(F.substring("word", first, m - u), F.substring("word", size - (m - u) + 1, m - u))]
        for kind, part in enumerate(parts):
            hashed = F.shiftleft(F.xxhash64(part, m).bitwiseAND(F.lit((1 << 45) - 1)), 2)
            places.append(F.struct((F.shiftleft(F.least(m, F.lit(32767)).cast("long"), 47) + hashed + kind).alias("place"),
                                   F.lit(long).alias("long")))
    return words.select("word", "n", F.explode(F.array(*places)).alias("at")).select("word", "n", "at.*")


def _matrices(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as rows of bytes from the left and from the right, padded by zeros, and their lengths."""
    size = pc.binary_length(words).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(words.to_pylist()) + b"\0", np.uint8)
    start = np.cumsum(size) - size
    column = np.arange(int(size.max()))
    held = column < size[:, None]
    left = np.where(held, data[np.where(held, start[:, None] + column, 0)], 0)
    right = np.where(held, data[np.where(held, (start + size - 1)[:, None] - column, 0)], 0)
    return left.astype(np.uint8), right.astype(np.uint8), size


def _agreement(a: np.ndarray, b: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """How many leading columns agree for each pair of a row of ``a`` and one of ``b`` in ``pairs``."""
    same, count = pairs.copy(), np.zeros(pairs.shape, np.int32)
    for column in range(min(a.shape[1], b.shape[1])):
        same &= a[:, column, None] == b[:, column]
        if not same.any():
            break
        count += same
    return count


def _near_in_tile(rows: tuple, columns: tuple, pairs: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are one edit apart, each only under the first kind of place where the two meet."""
    (left, right, size), (left_b, right_b, size_b) = rows, columns
    longer, shorter = np.maximum(size[:, None], size_b), np.minimum(size[:, None], size_b)
    pairs = pairs & (longer - shorter <= 1)
    # Padding agrees with padding; no more than the shorter word can.
    front = np.minimum(_agreement(left, left_b, pairs), shorter)
    back = np.minimum(_agreement(right, right_b, pairs), shorter)
    u = (2 * longer + 1) // 3
    first = np.where(front >= u, 0, np.where(back >= u, 1, 2))
    return np.nonzero(pairs & (front + back >= longer - 1) & (first == kind[:, None]))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word`` (Latin-1 bytes) with near words: their number and the most frequent one.

    Columns ``word``, ``n_near``, and ``form`` with ``form_n``; of equally
    frequent near words the least one is ``form``.
    """
    places = _meeting_places(words)
    sizes = places.groupBy("place").agg(F.count("*").alias("size"), F.max("long").alias("any_long")).where(
        "size > 1 and any_long").drop("any_long")
    dealt = in_blocks(places.join(sizes, "place"), "place", "word", F.ceil(F.col("size") / BLOCK_WORDS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_comparisons(batches, "place"):
            place, own, low, high, n = (table.column(x).to_numpy() for x in ("place", "own", "low", "high", "n"))
            long, word = table.column("long").to_numpy(), table.column("word").combine_chunks()
            length = place >> 47
            comparison = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            a, b, at = [], [], 0
            while at < len(place):
                # Places are in order of length; a tile holds words of much the same length.
                stop = min(at + max(1, min(TILE_WORDS, TILE_CHARS // int(length[at]))),
                           int(np.searchsorted(length, 2 * length[at], "right")))
                end = int(starts[comparison[stop - 1] + 1])
                tile = _matrices(word.slice(at, end - at))
                here, there = slice(at, stop), slice(at, end)
                pairs = ((comparison[here, None] == comparison[there]) & (long[here, None] | long[there])
                         & (np.arange(at, stop)[:, None] < np.arange(at, end))
                         & ((low[here] == high[here])[:, None] | (own[here, None] != own[there])))
                i, j = _near_in_tile(tuple(x[:stop - at] for x in tile), tile, pairs, place[here] & 3)
                a.append(i + at)
                b.append(j + at)
                at = stop
            one, other = np.concatenate(a + b), np.concatenate(b + a)
            if not len(one):
                continue
            # The most frequent near word first, of equal ones the least; words are sorted within a comparison.
            order = np.lexsort((other, -n[other], one))
            one, other = one[order], other[order]
            first = np.flatnonzero(np.concatenate([[True], one[1:] != one[:-1]]))
            yield pa.RecordBatch.from_arrays(
                [word.take(pa.array(one[first])), pa.array(np.diff(np.append(first, len(one)))),
                 pa.array(n[other[first]]), word.take(pa.array(other[first]))], ["word", "near", "form_n", "form"])

    found = dealt.select("place", "low", "high", "own", "word", "n", "long").mapInArrow(
        run, "word binary, near long, form_n long, form binary")
    return found.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    ).select("word", "n_near", "best.form", "best.form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every word that has a form.

    Each pass doubles the steps taken.  A form is at least ten times as
    frequent as its word, so chains are short and never closed.
    """
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(steps.join(further, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """For distinct words with their counts ``n``: near words, usual form and root.

    ``n_near`` counts the words one inserted, deleted or replaced character
    away.  ``form`` is the most frequent of them (of equal ones the least), if
    it is at least ``factor`` times as frequent as the word, else null.
    ``root`` is the last word on the way from form to form.  Words hold
    characters up to U+00FF.
    """
    coded = cut_lineage(words.select(F.encode("word", "ISO-8859-1").alias("word"), "n"))
    near = coded.join(near_words(coded), "word", "left")
    usual = F.col("form_n") >= factor * F.col("n")
    named = cut_lineage(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                    F.when(usual, F.col("form")).alias("form"),
                                    F.when(usual, F.col("form_n")).alias("form_n")))
    roots = _roots(named.where("form is not null"))
    text = lambda name: F.decode(name, "ISO-8859-1")
    return named.join(roots, "word", "left").select(
        text("word").alias("word"), text("form").alias("form"), text(F.coalesce("root", "word")).alias("root"),
        "n", "n_near", "form_n")
