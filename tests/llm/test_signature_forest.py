from __future__ import annotations

import random

from flightlake.llm import signature_forest
from tests.llm.conftest import prose
from tests.llm.test_jaccard_join import edited


def pairs(text: str | None) -> frozenset:
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset([tuple(words)] if words else [])


def model(texts: list) -> list[tuple]:
    """Every document compared with every other one."""
    sets = [pairs(t) for t in texts]
    least = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return [(i, len(s), least[i], least[i] == i) for i, s in enumerate(sets)]


def found(spark, texts: list) -> list[tuple]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(map(tuple, signature_forest.near_copies(docs).collect()))


def test_groups_equal_all_pairs(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "word", "Word", "other", "a b", "A b", "b a"]
    for group in range(20):
        base = prose(group, draw.randrange(20, 400))
        texts += [base] * draw.choice([1, 1, 3]) + [edited(base, draw.randrange(0, 25), draw) for _ in range(10)]
    draw.shuffle(texts)
    assert found(spark, texts) == model(texts)


def test_crowded_regions_are_split_and_lose_nothing(spark):
    draw = random.Random(6)
    base = prose(1, 120)
    texts = [edited(base, draw.randrange(0, 9), draw) for _ in range(700)]
    assert found(spark, texts) == model(texts)


def test_a_long_text_has_the_pairs_of_its_pieces(spark):
    text = " ".join(f"w{i}" for i in range(600_000))
    rows = found(spark, [text, text + " end", "x" * 5_000_000, ""])
    assert [r[:3] for r in rows] == [(0, 599_999, 0), (1, 600_000, 0), (2, 1, 2), (3, 0, 3)]
