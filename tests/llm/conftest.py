"""Small document tables that the tests build themselves."""

from __future__ import annotations

import random

import pytest

WORDS = ("the of and to in is that for it as was with be by on not he his but at are this have from or had an they "
         "which one you were her all she there would their we him been has when who will more no if out so said what "
         "up its about into than them can only other new some could time these two may then do first any my now such "
         "like our over man me even most made after also did many before must through back years where much your way").split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and repeated ids, null, empty, blank, short, long and repeated texts, and columns named like inner ones."""
    texts = [(1, prose(1, 80)), (1, prose(1, 80)), (2, prose(1, 80)), (2, prose(2, 70)), (3, None), (4, ""), (5, " \n\t "),
             (None, prose(3, 60)), (None, None), (6, "word"), (7, "é ß 𝔘   İ" * 20), (8, prose(4, 60_000)),
             (9, "same line\n" * 300), (10, prose(5, 90))]
    return spark.createDataFrame(
        [(i, t, "en", "web", len(t or ""), 7, "x", 1.5, [1]) for i, t in texts],
        "doc_id long, text string, lang string, source string, n_chars long, node long, row string, size double, "
        "ids array<int>")
