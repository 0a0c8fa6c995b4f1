from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flightlake.llm import neighbour_quality, quality_rules
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> dict[str, int]:
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + step for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}


def test_statistics_equal_a_plain_count(spark):
    odd = [(-1, "a b c a b c a"), (-2, "a\x0bb\r\n\nä ä\n ä ä\nä ä"), (-3, None), (-4, "\n\n"), (-5, "x y z # <|")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").union(
        spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.text_statistics(docs).collect():
        expected = counted(texts[r.doc_id])
        assert {name: r[name] for name in expected} == expected, texts[r.doc_id][:100]


def test_rules_find_the_thresholds_that_made_the_labels():
    draw = np.random.default_rng(1)
    rows = pd.DataFrame({name: draw.random(3000) for name in quality_rules.FEATURES})
    bad = (rows["repeated_lines"] >= 0.8) | (rows["symbols_per_word"] >= 0.7) & (rows["marks_per_word"] < 0.4)
    rules = quality_rules.learn_rules(rows[:2000], bad[:2000].to_numpy())
    found = np.zeros(1000, bool)
    for rule in rules:
        found |= rule.holds(rows[2000:])
    assert (found == bad[2000:].to_numpy()).mean() > 0.95
    assert quality_rules.learn_rules(rows, np.zeros(3000, bool)) == []


def test_rules_need_held_back_rows_that_support_them():
    # Two mislabelled rows far from all others, both among those that grow rules in one of the turns.
    draw = np.random.default_rng(2)
    rows = pd.DataFrame({name: draw.random(300) for name in quality_rules.FEATURES})
    bad = np.zeros(300, bool)
    bad[[0, 3]] = True
    rows.loc[bad, "repeated_lines"] = 5.0
    assert quality_rules.learn_rules(rows, bad) == []


def test_a_repeated_document_counts_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 5, f"some words {i}") for i in range(100)] + [(7, "a # b")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality_rules, "learn_rules", lambda rows, bad: seen.append((len(rows), int(bad.sum()))) or [])
    quality_rules.rules_from_labels(docs, labels)
    assert seen == [(6, 3)]


def test_held_out_documents_are_told_apart(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    voters = neighbour_quality.learn_voters(docs, labels, usable=~held_out)
    scored = neighbour_quality.score_documents(docs.where(held_out), voters).join(labels, "doc_id").toPandas()
    right = (scored["score"] >= 0.5) == (scored["quality"] == 1)
    good, poor = scored["quality"] == 1, scored["quality"] == 0
    print("right of good and of poor documents:", right[good].mean(), right[poor].mean(), len(scored))
    assert right[good].mean() > 0.9 and right[poor].mean() > 0.7
