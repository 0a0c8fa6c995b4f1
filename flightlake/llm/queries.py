"""One ready-to-run function per text job: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (bpe, column_packing, jaccard_join, neighbour_quality, page_text, quality_rules, resampling,
                            secret_scan, signature_forest, token_output, tree_sharding, weighted_samples)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents_judged_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the base limits and the learned rules keep it."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.rules_from_labels(docs, table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets lie in every document, their counts by kind and a digest of the basic kinds."""
    def texts(kinds: tuple[str, ...]) -> Column:
        chosen = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = ("assign", "access", "hex")
    return secret_scan.find_secrets(table(spark, folder, "documents")).select(
        "doc_id", *map(number, basic), F.sha2(texts(basic), 256).alias("base_sha256"),
        texts(secret_scan.KINDS).alias("spans"))


def documents_as_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text they decode to."""
    return bpe.decode_ids(bpe.encode_texts(table(spark, folder, "documents"))).select(
        "doc_id", F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def documents_in_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of which document lies where in the packed training sequences."""
    return column_packing.pack_pieces(token_output.cut_into_pieces(table(spark, folder, "documents")))


def documents_as_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The packed id rows of all documents with their segment ends and positions."""
    return token_output.packed_rows(table(spark, folder, "documents"))


def documents_near_others(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document is in, and how many documents are near it."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def documents_scored_by_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document; a third of the ids, by a checksum, is held out and never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    voters = neighbour_quality.learn_voters(docs, table(spark, folder, "labels"), usable=~held_out)
    return neighbour_quality.score_documents(docs, voters).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The one of 40 shards of nearly equal bytes that each document belongs in, and its place there."""
    return tree_sharding.shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def documents_with_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they and the next one's are."""
    return weighted_samples.compare_with_edits(table(spark, folder, "documents"))


def pages_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_drawn_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like the benchmark's texts, and its place among the quarter drawn."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def documents_in_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies by word pairs that each document is in, and whether it stands for the group."""
    return signature_forest.near_copies(table(spark, folder, "documents"))
