"""From raw documents to packed training sequences, one stage after the other.

Each stage takes a session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  ``run`` writes every stage's
documents to the shared folder before the next one reads them, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import column_packing, jaccard_join, neighbour_quality, quality_rules, secret_scan, token_output
from flightlake.llm.queries import table
from flightlake.session import cut_lineage, new_run_dir


def drop_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the base limits and the rules learned from labelled documents let pass."""
    rules = quality_rules.rules_from_labels(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality_rules.keep_by_rules(docs, rules)


def drop_by_neighbours(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose labelled neighbours call them good."""
    voters = neighbour_quality.learn_voters(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return neighbour_quality.keep_good(docs, voters)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each secret in them replaced by a mark; ``n_chars`` follows the new text."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents in pieces, with the training sequence and the place in it of each."""
    pieces = cut_lineage(token_output.cut_into_pieces(docs, with_ids=True)
                         .withColumn("piece_id", F.monotonically_increasing_id()))
    placed = column_packing.pack_pieces(pieces.drop("ids"))
    return placed.join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")


STAGES = [
    ("quality_rules", drop_by_rules),
    ("quality_classifier", drop_by_neighbours),
    ("near_duplicates", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return what the last one makes."""
    docs, out = table(spark, folder, "documents"), new_run_dir(spark, label="corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
