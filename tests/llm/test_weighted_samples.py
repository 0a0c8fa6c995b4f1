from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from flightlake.llm import weighted_samples as W
from tests.llm.conftest import prose


def similarity(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    whole = sum((a | b).values())
    return sum((a & b).values()) / whole if whole else 1.0


def test_agreement_is_the_generalised_similarity(spark):
    def own_words(i: int, text: str) -> str:
        return " ".join(f"{word}{i}" for word in text.split())  # so that the errors of the pairs are independent

    base = prose(1, 800)
    pairs = [(i, own_words(i, base[:1000 + i * 10]), own_words(i, base[i * 12:] if i % 2 else prose(i, 5 * i)))
             for i in range(1, 201)]
    rows = spark.createDataFrame(pairs, "id long, a string, b string")
    left = W.fingerprint_texts(rows.select("id", F.col("a").alias("text")))
    right = W.fingerprint_texts(rows.select("id", F.col("b").alias("text"))).withColumnRenamed("fingerprint", "other")
    near = {r.id: r.near for r in left.join(right, "id").select(
        "id", W.likeness(F.col("fingerprint"), F.col("other")).alias("near")).collect()}
    errors = [near[i] - similarity(a, b) for i, a, b in pairs]
    # One estimate from 48 samples has a standard error of at most 0.072.
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.08
    assert abs(sum(errors) / len(errors)) < 0.02


def test_edits_follow_the_next_document(spark):
    texts = {5: prose(1, 60), 9: "", 2: "ä𝔘b" * 9, 40: prose(1, 60), 7: "one two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in W.compare_with_edits(docs).collect()}
    order = sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        taken = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - taken] + texts[following][:taken]
        assert found[i].n_chars == len(texts[i])
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[5].fingerprint == found[40].fingerprint != found[7].fingerprint
    assert found[9].near_edited == 1.0 and found[9].near_next == 0.0
