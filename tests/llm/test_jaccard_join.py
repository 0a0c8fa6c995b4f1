from __future__ import annotations

import random

from flightlake.llm import jaccard_join
from tests.llm.conftest import prose


def shingles(text: str) -> frozenset:
    words = text.split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def edited(text: str, changes: int, draw: random.Random) -> str:
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(9999)}"
    return " ".join(words)


def test_links_and_classes_equal_all_pairs(spark):
    draw = random.Random(7)
    texts = []
    for group in range(25):
        base = prose(group, draw.randrange(20, 400))
        texts += [base] * draw.choice([1, 1, 3]) + [edited(base, draw.randrange(0, 12), draw) for _ in range(12)]
    draw.shuffle(texts)
    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    least = list(range(len(texts)))
    while True:
        after = [min([least[i], *(least[j] for j in near[i])]) for i in range(len(texts))]
        if after == least:
            break
        least = after
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].class_id for i in range(len(texts))] == least
    assert [found[i].links for i in range(len(texts))] == [len(x) for x in near]


def test_a_pair_at_the_threshold_survives_every_look():
    # With the expected number of matches no look drops the pair, and unlike pairs go at the first one.
    for compared, needed in jaccard_join.least_matches(0.8):
        assert 0.2 * compared < needed <= 0.8 * compared
