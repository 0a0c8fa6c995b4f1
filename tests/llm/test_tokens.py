from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightlake.llm import bpe, column_packing, token_output
from tests.conftest import data_dir
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def test_encoding_and_decoding_equal_the_library(spark, library):
    draw = random.Random(3)
    signs = "aeiou tn  'sdl019.,!-\n\t éÉßΣσςİıǅ中文字한글אבجد́‍👍🏽𝔘½²٣<|endoftext|>"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "ab" * 4000, "\x00\x01", "we'll they'RE", "İ" * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rows.union(spark.read.parquet(f"{data_dir()}/documents.parquet").select(F.col("doc_id") + 10_000, "text"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in bpe.decode_ids(bpe.encode_texts(rows)).collect():
        expected = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected, texts[r.doc_id][:80]
        assert r.text == library.decode(expected, skip_special_tokens=False)


def documents(spark):
    return spark.createDataFrame([(i, prose(i, 3 * i * i % 9000)) for i in range(120)], "doc_id long, text string")


def test_pieces_fill_sequences_without_gaps(spark):
    docs = documents(spark)
    placed = column_packing.pack_pieces(token_output.cut_into_pieces(docs)).toPandas()
    for _, piece in placed.groupby("doc_id"):
        piece = piece.sort_values("start")
        assert piece["start"].tolist() == [0, *piece["length"].cumsum()[:-1]]
        assert piece["length"].sum() == piece["doc_tokens"].iloc[0]
    for _, held in placed.groupby("sequence_id"):
        held = held.sort_values("offset")
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= 4096
    assert placed["doc_id"].nunique() == 120
    assert placed["sequence_id"].nunique() <= -(-placed["length"].sum() // 4096) + 1


def test_packed_rows_hold_every_document(spark):
    docs = documents(spark)
    expected = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() + [token_output.END_ID]
                for r in bpe.encode_texts(docs).collect()}
    parts: dict[int, dict[int, list[int]]] = {}
    for r in token_output.packed_rows(docs).collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == len(positions) == 4096
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.segment_ends, r.segment_ends[1:]):
            parts.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
        assert not ids[r.segment_ends[-1]:].any()
    assert {doc: sum((held[s] for s in sorted(held)), []) for doc, held in parts.items()} == expected


def test_best_fit_takes_the_fullest_sequence_that_has_room():
    draw = random.Random(4)
    lengths = [draw.randrange(1, 101) for _ in range(500)]
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(100 - n)
    found = token_output.best_fit_decreasing(lengths, 100)
    assert sorted(sum(found, [])) == list(range(500))
    assert sorted(100 - sum(lengths[i] for i in held) for held in found) == sorted(rooms)


def test_patterns_need_no_more_sequences_than_best_fit():
    draw = random.Random(5)
    histogram = {draw.randrange(900, 3000): draw.randrange(1, 400) for _ in range(60)}
    plan = column_packing.plan_patterns(histogram, 4096)
    greedy = len(token_output.best_fit_decreasing([n for n, times in histogram.items() for _ in range(times)], 4096))
    assert plan.sequences <= greedy * 1.01 + 1
