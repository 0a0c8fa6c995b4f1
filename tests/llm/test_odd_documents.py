"""Every operator on null, empty, long and repeated rows, on columns with clashing names, and on an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlake.llm import (bpe, column_packing, jaccard_join, neighbour_quality, page_text, quality_rules, resampling,
                            secret_scan, signature_forest, token_output, tree_sharding, weighted_samples)

RULES = [quality_rules.Rule((("symbols_per_word", True, 0.5),), 1.0)]


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit("z").alias("text"))


PER_ROW = {
    "links": jaccard_join.near_duplicates,
    "copies": signature_forest.near_copies,
    "draws": lambda docs: resampling.resample(docs, docs, carry=("ids", "row")),
    "secrets": secret_scan.find_secrets,
    "masked": secret_scan.mask_secrets,
    "rules": lambda docs: quality_rules.apply_quality_rules(docs, RULES),
    "learned rules": lambda docs: quality_rules.apply_quality_rules(
        docs, quality_rules.rules_from_labels(docs, labels(docs))),
    "scores": lambda docs: neighbour_quality.score_documents(docs, neighbour_quality.learn_voters(docs, labels(docs))),
    "shards": tree_sharding.shard_documents,
    "tokens": lambda docs: bpe.decode_ids(bpe.encode_texts(docs)),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_for_each(name, odd_documents):
    found = PER_ROW[name](odd_documents)
    assert sorted(str(r.doc_id) for r in found.select("doc_id").collect()) == sorted(
        str(r.doc_id) for r in odd_documents.select("doc_id").collect())
    assert PER_ROW[name](odd_documents.limit(0)).count() == 0


def test_filters_keep_all_columns(odd_documents):
    for kept in (quality_rules.keep_by_rules(odd_documents, RULES), jaccard_join.one_of_each(odd_documents),
                 neighbour_quality.keep_good(odd_documents, neighbour_quality.learn_voters(
                     odd_documents, labels(odd_documents)))):
        assert kept.columns == odd_documents.columns
        assert 0 < kept.count() < odd_documents.count()


def test_one_of_each_text_stays(odd_documents):
    kept = jaccard_join.one_of_each(odd_documents).collect()
    # Texts without words are copies of each other; a null id comes first.
    assert sum(not (r.text or "").split() for r in kept) == 1
    assert len({r.text for r in kept}) == len(kept)


def test_packing(odd_documents):
    pieces = token_output.cut_into_pieces(odd_documents)
    assert column_packing.pack_pieces(pieces).count() == pieces.count()
    held = token_output.packed_rows(odd_documents).select(F.explode("doc_ids")).count()
    assert held == pieces.count()
    empty = odd_documents.limit(0)
    assert column_packing.pack_pieces(token_output.cut_into_pieces(empty)).count() == 0
    assert token_output.packed_rows(empty).count() == 0


def test_fingerprints(odd_documents):
    found = weighted_samples.compare_with_edits(odd_documents)
    distinct = odd_documents.select("doc_id", F.coalesce("text", F.lit(""))).distinct()
    assert found.count() == distinct.count()
    assert weighted_samples.compare_with_edits(odd_documents.limit(0)).count() == 0


def test_pages(odd_documents):
    pages = odd_documents.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"),
                                 F.col("text").alias("html"), "node", F.lit(1).alias("covered"), F.lit(2).alias("host"))
    found = page_text.extract_text(pages.withColumn("url", F.lit(None).cast("string"))).collect()
    assert len(found) == pages.count() and all(r.text is not None for r in found)
    assert page_text.extract_text(pages.limit(0)).count() == 0
