"""Shards of nearly equal bytes from a k-d tree over document metadata.

Equal texts are one point of the tree, with the bytes of all their rows.  Each
node is cut across its widest dimension at the point that divides its bytes
as the room in the shards on both sides demands.  Histograms of bounded size,
refined around the cut, find these weighted medians for all nodes of a level
at once; no points ever leave the executors.

Large groups of equal texts are placed first, whole, each in the shard with
the most room, and the tree fills up what they leave.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.sequence import ranked
from flightlake.session import cut_lineage, literal_rows

#: Bytes that each row takes besides its text.
ROW_BYTES = 16

#: Each pass over a level tells this many bits of the cut.
BITS = 12

#: A group of equal texts with more than this share of a shard is placed before the tree is built.
LARGE_GROUP = 0.1

_KEY_BITS = 48


def _key(part: Column, tie: Column) -> Column:
    """A position on one dimension in 48 bits: 24 for the value, from 0 to 1, and 24 that order equal values."""
    value = F.least(F.greatest((part * (1 << 24)).cast("long"), F.lit(0)), F.lit((1 << 24) - 1))
    return F.shiftleft(value, 24).bitwiseOR(tie.bitwiseAND(F.lit((1 << 24) - 1)))


def _place_large(groups: list[tuple[int, int, int]], shards: int, share: float) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """(text hash, part, shard) of each group (text hash, part, bytes), and the bytes that each shard has left."""
    room, placed = np.full(shards, share), []
    for text, part, size in sorted(groups, key=lambda g: (-g[2], g)):
        shard = int(room.argmax())
        placed.append((text, part, shard))
        room[shard] -= size
    return placed, np.maximum(room, 0)


def _cuts(points: DataFrame, nodes: dict[int, tuple[int, int]], dimensions: list[str],
          room: np.ndarray) -> dict[int, tuple[str, int]]:
    """For each node with (first shard, shards): the dimension that it is cut on and the first key of its right side.

    ``room`` has the bytes that each shard may take.
    """
    spread = points.groupBy("node").agg(
        F.sum("bytes").alias("bytes"), *[F.min(d).alias(f"least_{d}") for d in dimensions],
        *[F.max(d).alias(f"most_{d}") for d in dimensions]).toPandas().set_index("node")
    chosen, wanted, found = {}, {}, {}
    for node, row in spread.iterrows():
        if node in nodes:
            chosen[node] = max(dimensions, key=lambda d: row[f"most_{d}"] - row[f"least_{d}"])
            first, count = nodes[node]
            left, both = room[first:first + count // 2].sum(), room[first:first + count].sum()
            wanted[node] = float(row["bytes"]) * (left / both if both else 0.5)
            found[node] = 0
    if not chosen:
        return {}
    position = F.coalesce(*[F.when(F.col("node").isin([n for n in chosen if chosen[n] == d]), F.col(d))
                            for d in dimensions])
    keyed = points.withColumn("key", position).where("key is not null")
    for shift in range(_KEY_BITS - BITS, -1, -BITS):
        known = F.element_at(F.create_map(*[F.lit(x) for n in found for x in (n, found[n] >> (shift + BITS))]),
                             F.col("node"))
        counted = (keyed.where(F.shiftright("key", shift + BITS) == known)
                   .groupBy("node", F.shiftright("key", shift).alias("bin")).agg(F.sum("bytes").alias("bytes"))
                   .toPandas())
        for node, rows in counted.groupby("node"):
            rows = rows.sort_values("bin")
            before = np.concatenate([[0], np.cumsum(rows["bytes"].to_numpy(float))])
            at = min(int(np.searchsorted(before, wanted[node], "right")) - 1, len(rows) - 1)
            if shift == 0 and wanted[node] - before[at] > before[at + 1] - wanted[node]:
                found[node] = int(rows["bin"].iloc[at]) + 1  # the cut lies nearer to the end of the last point
            else:
                found[node] = int(rows["bin"].iloc[at]) << shift
            wanted[node] -= before[at]
    return {node: (chosen[node], found[node]) for node in chosen}


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    ``size`` is the UTF-8 length of the text, 0 for null, plus 16.  Shards
    get nearly equal sums of it.  Rows with equal texts stay together unless
    they hold more than a whole shard; only then are they dealt out in parts,
    as few as fit.  Metadata beyond ``doc_id``, ``source`` and ``lang`` is not read,
    and each of these may be missing or null.  With fewer texts than shards
    some shards stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")

    def name(column: str) -> Column:
        return F.col(column).cast("string") if column in docs.columns else F.lit(None).cast("string")

    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        name("source").alias("source"), name("lang").alias("lang")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(total / shards, 1.0)
    # Groups above a tenth of a shard are few: at most ten for each shard.
    large = rows.groupBy("text_hash").agg(F.sum("size").alias("group_bytes")).where(
        F.col("group_bytes") > share * LARGE_GROUP).select(
        "text_hash", F.ceil(F.col("group_bytes") / share).alias("parts"))
    rows = cut_lineage(rows.join(F.broadcast(large), "text_hash", "left").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).drop("parts"))
    first, room = _place_large([tuple(r) for r in rows.where("part is not null").groupBy("text_hash", "part").agg(
        F.sum("size")).collect()], shards, share)
    fixed = rows.join(F.broadcast(literal_rows(rows.sparkSession, first, "text_hash long, part int, shard int")),
                      ["text_hash", "part"])
    rows = rows.where("part is null").drop("part")
    span = rows.agg(F.min("doc_id"), F.max("doc_id"), F.max("size")).first()
    low, high, longest = (float(x or 0) for x in span)

    def spot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << 20)) / (1 << 20)

    tie = F.xxhash64("text_hash")
    points = cut_lineage(
        rows.groupBy("text_hash").agg(
            F.sum("size").alias("bytes"), F.min("doc_id").alias("first_id"), F.max("size").alias("size"),
            F.min("source").alias("source"), F.min("lang").alias("lang"))
        .select("text_hash", "bytes",
                _key((F.coalesce("first_id", F.lit(0)) - low) / max(high - low, 1.0), tie).alias("by_id"),
                _key(F.log2("size") / np.log2(max(longest, 2.0)), tie).alias("by_size"),
                _key(spot("source"), tie).alias("by_source"), _key(spot("lang"), tie).alias("by_lang"),
                F.lit(0).alias("node")))
    nodes = {0: (0, shards)}
    while open_nodes := {n: x for n, x in nodes.items() if x[1] > 1}:
        cuts = _cuts(points, open_nodes, ["by_id", "by_size", "by_source", "by_lang"], room)
        after = {n: x for n, x in nodes.items() if x[1] == 1}
        chain = None
        for node, (first, count) in open_nodes.items():
            left = count // 2
            after |= {2 * node + 1: (first, left), 2 * node + 2: (first + left, count - left)}
            if node in cuts:
                dimension, key = cuts[node]
                step = F.when(F.col(dimension) < key, 2 * node + 1).otherwise(2 * node + 2)
                chain = (F if chain is None else chain).when(F.col("node") == node, step)
        nodes = after
        if chain is None:
            break
        # Each level names the one before many times over, so it is written out.
        points = cut_lineage(points.withColumn("node", chain.otherwise(F.col("node"))))
    shard_of = F.create_map(*[F.lit(x) for n, (first, _) in nodes.items() for x in (n, first)])
    columns = ["doc_id", "size", "text_crc32", "shard"]
    placed = rows.join(points.select("text_hash", F.element_at(shard_of, F.col("node")).alias("shard")), "text_hash"
                       ).select(*columns).union(fixed.select(*columns))
    numbered = cut_lineage(ranked(placed, ["shard", "doc_id", "text_crc32"], "_rank", start=-1))
    first = {r["shard"]: r["first"] for r in numbered.groupBy("shard").agg(F.min("_rank").alias("first")).collect()}
    if not first:
        return numbered.withColumn("slot", F.col("_rank")).drop("_rank")
    start = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    return numbered.withColumn("slot", F.col("_rank") - F.element_at(start, F.col("shard"))).drop("_rank")
