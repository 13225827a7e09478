"""Bounded samples of labelled documents, and stable hold-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents a classifier is fitted on at most. Scoring always covers every document.
SAMPLE_DOCUMENTS = 6_000


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """At most ``size`` labelled documents as (doc_id, text, label).

    The sample is drawn from the labels by hash, so it is the same on every run, and it is
    small enough to broadcast: texts are never shuffled. Labels that are null or contradict
    each other are left out.
    """
    chosen = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
              .where("doc_id is not null and label in (0, 1)")
              .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("top"))
              .where("label = top")
              .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
              .orderBy("draw", "doc_id").limit(size).select("doc_id", "label"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
