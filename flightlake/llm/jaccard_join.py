"""Near-duplicate join on word shingles: Jaccard similarity from MinHash candidates, verified exactly.

Texts with the same set of shingles are one class, so copies cost one row.
Classes that share a band of MinHash values are candidates.  Each candidate
pair's values are compared a few at a time, and the pair is dropped once it is
all but certain that its similarity misses the threshold.  Pairs that survive
tie classes into small groups; within a group the shingle sets decide.

Large buckets and groups are cut into blocks, and each task compares two
blocks.  Tasks give back link counts and one edge per class, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm import text as T
from flightlake.llm.components import components
from flightlake.session import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: Bands and MinHash values in each; a pair at the threshold shares no band once in 14,000 cases.
BANDS, BAND_ROWS = 24, 5

#: Values compared before each look at the posterior, and the chance below which a pair is dropped.
STEP, TOLERANCE = 24, 1e-6

#: Classes in a block, and shingles in a block.
BLOCK_CLASSES, BLOCK_SHINGLES = 512, 1 << 20

_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * 2 + 1


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts end to end, sorted within each, and where each text starts.

    Words are runs without ASCII white space.  A text with fewer words than a
    shingle has one shingle of all its words; one without words has none.
    """
    data, bounds = T.utf8_bytes(column)
    starts, ends = T.runs(data, bounds, T.WHITE_SPACE)
    words = np.searchsorted(starts, bounds)
    hashes, first = T.window_hashes(T.run_hashes(data, starts, ends), words, SHINGLE_WORDS)
    owner = np.searchsorted(words, first, "right") - 1
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def set_names(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit names of each set of hashes, equal for equal sets."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(T.mixed(hashes ^ np.uint64(salt)))])
            for salt in (0x51ED270B, 0x2545F4914F6CDD1D)]
    size = np.diff(starts).astype(np.uint64)
    return tuple(T.mixed(s[starts[1:]] - s[starts[:-1]] + size).view(np.int64) for s in sums)


def _read(docs: DataFrame) -> DataFrame:
    """Ids and texts, null as empty, with a hash that tells texts of repeated ids apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def profiles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, the names ``set_a`` and ``set_b`` of its shingle set, its size, and its MinHash values.

    ``signature`` has one byte for each value; ``bands`` one hash for each
    band.  A text without words has no bands.
    """
    names = ["doc_id", "text_hash", "set_a", "set_b", "shingles", "signature", "bands"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            hashes, starts = shingle_hashes(part.column("text"))
            filled = np.flatnonzero(np.diff(starts))
            least = np.empty((len(filled), len(_FACTORS)), np.uint32)
            if len(filled):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i, factor in enumerate(_FACTORS):
                    least[:, i] = np.minimum.reduceat(short * factor, starts[filled])
            values = T.mixed(least.astype(np.uint64) + np.arange(len(_FACTORS), dtype=np.uint64) * np.uint64(1 << 32))
            bands = T.mixed(values.reshape(-1, BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)
            signatures, keys = [b""] * (len(starts) - 1), [[]] * (len(starts) - 1)
            for at, row, key in zip(filled, values.astype(np.uint8), bands.tolist()):
                signatures[at], keys[at] = row.tobytes(), key
            a, b = set_names(hashes, starts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(a), pa.array(b),
                 pa.array(np.diff(starts).astype(np.int64)),
                 pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], names)

    return _read(docs).mapInArrow(
        run, "doc_id long, text_hash long, set_a long, set_b long, shingles long, signature binary, bands array<long>")


@lru_cache(8)
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) for each look at a pair.

    With a uniform prior, m matches in n values leave the similarity above
    the threshold with the probability that n + 1 trials at the threshold
    have at most m successes.  One-byte values also match by chance, once in
    256, which lifts the threshold a little.
    """
    chance = threshold + (1 - threshold) / 256
    found = []
    for n in range(STEP, len(_FACTORS) + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * chance ** m * (1 - chance) ** (n + 1 - m)
        found.append((n, m))
    return found


def likely_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs (a[i], b[i]) of signature rows may still reach the threshold after all values."""
    alive, matches, before = np.arange(len(a)), np.zeros(len(a), np.int32), 0
    for n, needed in least_matches(threshold):
        matches[alive] += (left[a[alive], before:n] == right[b[alive], before:n]).sum(axis=1, dtype=np.int32)
        alive, before = alive[matches[alive] >= needed], n
    return alive


def in_blocks(rows: DataFrame, key: str, node: str, blocks: Column) -> DataFrame:
    """Deal each row to all comparisons of its block with the others of its key.

    ``blocks`` is the number of blocks of the key.  Adds ``own`` (the row's
    block) and the comparison's two blocks, ``low`` and ``high``.
    """
    return (rows.withColumn("_blocks", blocks.cast("int"))
            .withColumn("own", F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")})
            .drop("_blocks", "_other")
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", node))


def whole_comparisons(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole comparisons, and where each comparison starts in them, with the end last."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [batch.column(name).to_numpy() for name in (key, "low", "high")]
        change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in names], axis=0)) + 1
        if waiting:
            last = waiting[-1]
            same = all(last.column(name)[-1].as_py() == x[0] for name, x in zip((key, "low", "high"), names))
            change = change if same else np.concatenate([[0], change])
        if len(change):
            cut = int(change[-1])
            yield _with_starts(waiting + [batch.slice(0, cut)], key)
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield _with_starts(waiting, key)


def _with_starts(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    found = pa.Table.from_batches(parts).combine_chunks()
    names = [found.column(name).to_numpy() for name in (key, "low", "high")]
    change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in names], axis=0)) + 1
    return found, np.concatenate([[0], change, [found.num_rows]])


def pairs_of_blocks(own: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one comparison: between its two blocks, or within one."""
    if low == high:
        return np.triu_indices(len(own), 1)
    low, high = np.flatnonzero(own == low), np.flatnonzero(own == high)
    return np.repeat(low, len(high)), np.tile(high, len(low))


def forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the least one that it is joined to, in place of all its links."""
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    tied = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[tied], nodes[label[tied]]


def candidate_edges(classes: DataFrame, threshold: float) -> DataFrame:
    """Edges that tie classes with a common band whose MinHash values do not rule the threshold out."""
    keys = classes.select("node", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = keys.join(shared, "bucket").join(classes.select("node", "signature"), "node")
    dealt = in_blocks(members, "bucket", "node", F.ceil(F.col("size") / BLOCK_CLASSES))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_comparisons(batches, "bucket"):
            nodes, own, low, high = (rows.column(name).to_numpy() for name in ("node", "own", "low", "high"))
            signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8
                                       ).reshape(len(nodes), -1)
            sizes = np.diff(starts)
            found = []
            # Buckets of two, which most are, go together.
            twos = starts[:-1][(sizes == 2) & (low[starts[:-1]] == high[starts[:-1]])]
            good = likely_pairs(signatures, signatures, twos, twos + 1, threshold)
            found.append((nodes[twos[good]], nodes[twos[good] + 1]))
            for start, size in zip(starts[:-1], sizes):
                if size < 2 or size == 2 and low[start] == high[start]:
                    continue
                here = slice(start, start + size)
                a, b = pairs_of_blocks(own[here], low[start], high[start])
                good = likely_pairs(signatures[here], signatures[here], a, b, threshold)
                found.append(forest(nodes[here], a[good], b[good]))
            a, b = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.select("bucket", "low", "high", "own", "node", "signature").mapInArrow(run, "a long, b long")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets share, from products of membership matrices of bounded width."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int((times > 1).sum()), width):
        here = slice(*np.searchsorted(column, [first, first + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[here], column[here] - first] = 1
        found += held @ held.T
    return found


def exact_links(members: DataFrame, threshold: float,
                sets_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = shingle_hashes) -> DataFrame:
    """For classes in groups: (``node``, ``other``, ``links``) from comparing their shingle sets.

    ``links`` counts the texts of linked classes that one comparison found;
    ``other`` is a class that ``node`` is joined to, itself if there is none.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"), F.sum("shingles").alias("all_shingles"))
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_CLASSES), F.ceil(F.col("all_shingles") / BLOCK_SHINGLES))
    dealt = in_blocks(members.join(sizes, "component"), "component", "node", blocks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_comparisons(batches, "component"):
            nodes, own, low, high, copies = (
                rows.column(name).to_numpy() for name in ("node", "own", "low", "high", "copies"))
            every = []
            for part in T.text_slices(rows.to_batches()):
                hashes, bounds = sets_of(part.column("text"))
                every += np.split(hashes, bounds[1:-1])
            out = []
            for start, end in zip(starts[:-1], starts[1:]):
                sets = every[start:end]
                count = np.array([len(s) for s in sets], np.float64)
                common = _common(sets).astype(np.float64)
                linked = common >= threshold * (count[:, None] + count - common) - 1e-9
                if low[start] != high[start]:
                    linked &= own[start:end, None] != own[start:end]
                np.fill_diagonal(linked, False)
                a, b = np.nonzero(np.triu(linked))
                other = nodes[start:end].copy()
                tied, least = forest(nodes[start:end], a, b)
                other[np.searchsorted(nodes[start:end], tied)] = least
                out.append((nodes[start:end], other, linked @ copies[start:end]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)],
                                             ["node", "other", "links"])

    return dealt.select("component", "low", "high", "own", "node", "copies", "text").mapInArrow(
        run, "node long, other long, links long")


def _linked(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The profile of every row, and for each shingle set its links, its component and a row that has it."""
    described = cut_lineage(profiles(docs))
    classes = cut_lineage(
        described.groupBy("set_a", "set_b").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("shingles").alias("shingles"),
            F.first("signature").alias("signature"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()))
    groups = components(candidate_edges(classes, threshold))
    held = classes.join(groups, "node").select(
        "node", "component", "copies", "shingles", F.col("sample.doc_id").alias("sample_id"),
        F.col("sample.text_hash").alias("text_hash"))
    # One text stands for each class; repeated rows of it are one.
    texts = (_read(docs).join(held, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("sample_id")))
             .groupBy("node").agg(*[F.first(name).alias(name) for name in ("component", "copies", "shingles", "text")]))
    found = cut_lineage(exact_links(cut_lineage(texts), threshold))
    joined = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("near"))
    named = (classes.select("node", "set_a", "set_b", "copies", "first_id", "sample")
             .join(links, "node", "left").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node"))
             .withColumn("links", F.col("copies") - 1 + F.coalesce("near", F.lit(0))))
    return described, named


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``class_id`` and ``links``.

    ``links`` is the number of other rows whose text has a shingle similarity
    of at least ``threshold``.  ``class_id`` is the least ``doc_id`` among the
    rows that links join, over any number of steps; a row without links is
    its own class.  Null texts count as empty, and texts without words are
    copies of each other.  Rows may repeat, ids may repeat or be null; other
    columns are not read.
    """
    described, named = _linked(docs, threshold)
    least = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = named.join(least, "component").select("set_a", "set_b", "class_id", "links")
    return described.select("doc_id", "set_a", "set_b").join(named, ["set_a", "set_b"]).select(
        "doc_id", "class_id", "links")


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each group of near copies, the one with the least id, with all columns of ``docs``.

    A null id is less than others.  Of rows that have the same id and text one stays.
    """
    _, named = _linked(docs, threshold)
    kept = named.groupBy("component").agg(F.min("sample").alias("kept")).select(
        F.struct(F.coalesce("kept.doc_id", F.lit(-1)), F.col("kept.doc_id").isNull(), "kept.text_hash").alias("_kept"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = F.col("doc_id").cast("long")
    rows = docs.select(F.struct("*").alias("_row"), F.struct(
        F.coalesce(number, F.lit(-1)), number.isNull(), F.xxhash64(text)).alias("_kept"))
    return rows.join(kept, "_kept").groupBy("_kept").agg(F.first("_row").alias("_row")).select("_row.*")
