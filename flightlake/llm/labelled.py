"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int,
                       usable: Column | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled ids, the first by a hash of the id.

    ``usable``, a condition on ``doc_id``, says which labels may be used at
    all.  Labels without an id or a value are left out; an id with two labels
    counts with the lower one.  Only the chosen ids are broadcast, so the
    texts are read where they lie.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).where(
        "doc_id is not null and label is not null")
    if usable is not None:
        known = known.where(usable)
    chosen = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
