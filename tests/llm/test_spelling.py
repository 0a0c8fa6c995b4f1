from __future__ import annotations

import random
import re
from collections import Counter

from flightlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def model(counts: dict[str, int]) -> list[tuple]:
    """Every word compared with every other one."""
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


def group(spark, counts: dict[str, int]) -> list[tuple]:
    return sorted(map(tuple, spelling.group_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()))


def test_variants_equal_all_pairs(spark):
    draw = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choice("abcdéÿß") for _ in range(draw.choice([7, 7, 8, 9, 12, 20])))
        counts[word] = draw.choice([2, 5, 5000])
        for _ in range(12):  # edits of edits make chains of forms
            at, new = draw.randrange(len(word)), draw.choice("abcé")
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + new + word[at:], word[:at] + new + word[at + 1:]])
            if len(word) < 7:
                break
            counts.setdefault(word, draw.choice([2, 2, 30, 400]))
    found = group(spark, counts)
    assert found == model(counts)
    assert any(form and root != form for _, form, root, *_ in found)


def test_one_crowded_place(spark):
    # All words share their first eight letters; more of them than fit into one block.
    letters = "abcdefghijklmnop"
    counts = {f"crowdeds{a}{b}{c}": 3 for a in letters for b in letters for c in letters[:10]}
    found = group(spark, counts)
    assert len(found) == 2560 and all(row[4] == 15 + 15 + 9 for row in found)


def test_very_long_words(spark):
    long = "ab" * 50_000
    found = group(spark, {long: 50, long[:-1]: 2, long[5:]: 2, "shorter": 2})
    assert [(len(row[0]), row[4], len(row[2])) for row in found] == [
        (99_999, 1, 100_000), (100_000, 1, 100_000), (99_995, 0, 99_995), (7, 0, 7)]


def test_counts_follow_runs_of_letters(spark, odd_documents):
    texts = [None, "", "Straßen×Straßen STRAßEN", "Ünlü—ünlüler ünlüler", "aaaaaaa1aaaaaaa_aaaaaaaéaaaaaaa",
             ("counted " * 300_000) + "Лcounted", "once-only"]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {
        w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert spelling.group_variants(spelling.count_words(odd_documents)).count() > 0
    assert spelling.group_variants(spelling.count_words(odd_documents.limit(0))).count() == 0
