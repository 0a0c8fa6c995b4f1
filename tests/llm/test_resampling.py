from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import pytest
from pyspark.sql import functions as F

from flightlake.llm import resampling
from flightlake.session import cut_lineage
from tests.llm.conftest import prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % resampling.BUCKETS for f in words + pairs]


def model(docs: list[tuple], target: list[str]) -> list[tuple]:
    """Each document's id, features, weight, score and rank, with a full sort."""
    read = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for r in read for b in r[2]), Counter(b for x in target for b in features(x)[1])
    n = resampling.BUCKETS
    gain = {b: floor(1000 * log((t[b] + 1) * (s.total() + n) / ((s[b] + 1) * (t.total() + n)))) for b in s}
    rows = []
    for i, words, found in read:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for place, row in enumerate(able[:len(able) * 25 // 100], 1):
        row[5] = place
    return sorted(map(tuple, rows), key=repr)


def test_scores_and_ranks_equal_a_full_sort(spark):
    draw = random.Random(1)
    docs = [(i, prose(i, draw.choice([3, 19, 20, 60, 200]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "Größe" * 9 + " ÅB 12,x " * 30), (303, "a" * 70_000 + " end" * 30)]
    target = [prose(1000 + i, 50) for i in range(5)] + ["time people year"] * 40
    found = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == model(docs, target)


def test_a_long_text_counts_like_its_pieces(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three " * 400_000)], "doc_id long, text string")
    row = resampling.weigh_documents(docs, resampling.count_buckets(docs)).first()
    assert (row.n_words, row.n_features) == (1_200_000, 2_399_999)


def test_repeated_rows_get_ranks_of_their_own(spark):
    docs = spark.createDataFrame([(1, prose(1, 40))] * 40 + [(None, prose(2, 40))] * 40, "doc_id long, text string")
    found = resampling.resample(docs, docs, carry=("text",))
    assert sorted(r.rank for r in found.collect() if r.rank) == list(range(1, 21))
    assert found.where(F.length("text") > 0).count() == 80


@pytest.mark.parametrize("place", [1, 2, 77, 400, 799, 800])
def test_selection_finds_the_key_at_any_place(spark, place):
    draw = random.Random(place)
    keys = [(draw.choice([5, 5, 5, draw.randrange(10)]), draw.randrange(4), row) for row in range(800)]
    held = cut_lineage(spark.createDataFrame(keys, "_cost long, _id long, _row long").repartition(7)
                       .sortWithinPartitions("_cost", "_id", "_row"))
    assert resampling.key_at(held, place) == list(sorted(keys)[place - 1])
