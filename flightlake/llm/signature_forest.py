"""Near copies by a forest of sorted signature orders.

Every text has several orders, each a short row of MinHash values of its word
pairs.  Sorted, texts with much in common stand next to each other, and the
longer the prefix two of them share, the more alike they are.  Texts that
share a prefix of some order are one region of it.  A region starts at a short
prefix and is split by one more value while it holds too many texts, so the
depth follows how crowded each place is.  Within a region a sketch tells which
texts can be alike at all; then whole sets of word pairs decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import text as T
from flightlake.llm.components import components
from flightlake.llm.jaccard_join import exact_links, forest, in_blocks, pairs_of_blocks, set_names, whole_comparisons
from flightlake.session import cut_lineage

SHINGLE_WORDS, THRESHOLD = 2, 0.8

#: Sorted orders, and the least and most values of a shared prefix.  A pair at the threshold shares none of the
#: longest prefixes once in 60,000 cases.
ORDERS, LEAST_DEPTH, MOST_DEPTH = 36, 4, 6

#: A region with more texts is split while its prefix can grow; beyond that it is compared in blocks of this size.
REGION_TEXTS, BLOCK_TEXTS = 64, 512

#: Values in a sketch, and how many must agree: a pair at the threshold has fewer once in a million cases.
SKETCH, SKETCH_NEEDED = 128, 80

_FACTORS = np.random.Generator(np.random.PCG64(12)).integers(0, 1 << 31, ORDERS * MOST_DEPTH, dtype=np.uint32) * 2 + 1


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of the word pairs of all texts end to end, sorted within each, and where each text starts.

    Words are runs without ASCII white space, with A to Z in lower case.  A
    text of one word has that word as its only hash; one without words has
    none.  Long texts are worked through in pieces.
    """
    found, owners, at = [], [], 0
    for rows, pieces in T.in_pieces([pa.RecordBatch.from_arrays([column], ["text"])], T.WHITE_SPACE):
        hashes, owner, lone = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for data, bounds, more in pieces:
            data = T.LOWER[data]
            starts, ends = T.runs(data, bounds, T.WHITE_SPACE)
            words = np.searchsorted(starts, bounds)
            named = T.run_hashes(data, starts, ends)
            new, first = T.window_hashes(named, words, SHINGLE_WORDS, short=rows.num_rows > 1)
            lone = named[:1] if len(named) else lone
            of = np.searchsorted(words, first, "right") - 1
            order = np.lexsort((new, of))
            new, of = new[order], of[order]
            kept = np.ones(len(new), bool)
            kept[1:] = (new[1:] != new[:-1]) | (of[1:] != of[:-1])
            hashes, owner = (np.union1d(hashes, new[kept]), owner) if more else (new[kept], of[kept])
        if rows.num_rows == 1:
            hashes = hashes if len(hashes) else T.mixed(lone)
            owner = np.zeros(len(hashes), np.int64)
        found.append(hashes)
        owners.append(owner + at)
        at += rows.num_rows
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(owners), np.arange(len(column) + 1))


def describe(docs: DataFrame) -> DataFrame:
    """For every row ``doc_id``, the hash of its text, two names of its set, the set's size, its orders and its sketch.

    An order is its number in one byte and two bytes for each value, so that a
    prefix of it names a region.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = ["doc_id", "text_hash", "set_a", "set_b", "shingles", "orders", "sketch"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            hashes, starts = shingle_sets(part.column("text"))
            filled = np.flatnonzero(np.diff(starts))
            least = np.empty((len(filled), len(_FACTORS)), np.uint32)
            if len(filled):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i, factor in enumerate(_FACTORS):
                    least[:, i] = np.minimum.reduceat(short * factor, starts[filled])
            values = T.mixed(least.astype(np.uint64) + np.arange(len(_FACTORS), dtype=np.uint64) * np.uint64(1 << 32))
            rows = np.empty((len(filled), ORDERS, 1 + 2 * MOST_DEPTH), np.uint8)
            rows[:, :, 0] = np.arange(ORDERS)
            rows[:, :, 1:] = values.astype(np.uint16).view(np.uint8).reshape(len(filled), ORDERS, 2 * MOST_DEPTH)
            width = rows.shape[2]
            ordered = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(width), len(filled) * ORDERS, [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())
            offsets = np.concatenate([[0], np.cumsum(np.where(np.diff(starts) > 0, ORDERS, 0))]).astype(np.int32)
            sketches = [b""] * (len(starts) - 1)
            for at, row in zip(filled, (values[:, :SKETCH] >> np.uint64(32)).astype(np.uint8)):
                sketches[at] = row.tobytes()
            a, b = set_names(hashes, starts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(a), pa.array(b), pa.array(np.diff(starts)),
                 pa.ListArray.from_arrays(pa.array(offsets), ordered), pa.array(sketches, pa.binary())], names)

    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, set_a long, set_b long, shingles long, orders array<binary>, sketch binary")


def regions(classes: DataFrame) -> DataFrame:
    """``node`` and ``region`` for every place where a class has neighbours, with the number of classes there."""
    rest = classes.select("node", F.explode("orders").alias("order"))
    found = None
    for depth in range(LEAST_DEPTH, MOST_DEPTH + 1):
        rows = rest.withColumn("region", F.xxhash64(F.substring("order", 1, 1 + 2 * depth), F.lit(depth)))
        # Stored first, so that Spark can split a crowded region in the join.
        sizes = cut_lineage(rows.groupBy("region").agg(F.count("*").alias("size")).where("size > 1"))
        rows = cut_lineage(rows.join(sizes, "region"))
        ready = rows.where((F.col("size") <= REGION_TEXTS) | F.lit(depth == MOST_DEPTH)).select("node", "region", "size")
        found = ready if found is None else found.union(ready)
        rest = rows.where(F.col("size") > REGION_TEXTS).select("node", "order")
    return found


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Edges that tie classes of one region whose sketches agree well enough."""
    members = regions(classes).join(classes.select("node", "sketch"), "node")
    dealt = in_blocks(members, "region", "node", F.ceil(F.col("size") / BLOCK_TEXTS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_comparisons(batches, "region"):
            nodes, own, low, high = (rows.column(name).to_numpy() for name in ("node", "own", "low", "high"))
            sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), -1)
            twos = starts[:-1][(np.diff(starts) == 2) & (low[starts[:-1]] == high[starts[:-1]])]
            good = twos[(sketches[twos] == sketches[twos + 1]).sum(axis=1) >= SKETCH_NEEDED]
            found = [(nodes[good], nodes[good + 1])]
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start < 2 or end - start == 2 and low[start] == high[start]:
                    continue
                a, b = pairs_of_blocks(own[start:end], low[start], high[start])
                here = sketches[start:end]
                alike = np.zeros(len(a), bool)
                for at in range(0, len(a), 1 << 15):
                    some = slice(at, at + (1 << 15))
                    alike[some] = (here[a[some]] == here[b[some]]).sum(axis=1) >= SKETCH_NEEDED
                found.append(forest(nodes[start:end], a[alike], b[alike]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return dealt.select("region", "low", "high", "own", "node", "sketch").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For every row ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Two rows are linked if the sets of their word pairs have a similarity of
    at least ``threshold``.  ``component_id`` is the least ``doc_id`` that
    links lead to over any number of steps, and the row that has it is kept.
    Null, empty and blank texts are linked with nothing.  Rows may repeat, ids
    may repeat or be null (a null id is never the least, unless all are null,
    and then the row is kept); other columns are not read.
    """
    described = cut_lineage(describe(docs))
    classes = cut_lineage(
        described.where("shingles > 0").groupBy("set_a", "set_b").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("sample"),
            *[F.first(name).alias(name) for name in ("shingles", "orders", "sketch")])
        .withColumn("node", F.monotonically_increasing_id()))
    groups = components(candidate_edges(classes))
    held = classes.join(groups, "node").select(
        "node", "component", "copies", "shingles", F.col("sample.doc_id").alias("sample_id"),
        F.col("sample.text_hash").alias("text_hash"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = (docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
             .join(held, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("sample_id")))
             .groupBy("node").agg(*[F.first(name).alias(name) for name in ("component", "copies", "shingles", "text")]))
    links = exact_links(cut_lineage(texts), threshold, shingle_sets)
    joined = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = classes.select("node", "set_a", "set_b", "first_id").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("set_a", "set_b", "component_id")
    linked = described.join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", F.col("shingles").alias("n_shingles"), component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
