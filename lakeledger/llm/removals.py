"""What each stage of a corpus pipeline removes, by source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def removed_by_stage(steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """Documents and words that every step removes and leaves, per source.

    ``steps`` holds named frames with ``source`` and ``text``: first the documents as they came, then
    what each stage kept. A source appears with every stage that still received some of it;
    documents without a source form a group of their own, and a NULL text has no words.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    counted = [docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"),
                                          F.sum(words).alias("words")).withColumn("step", F.lit(step))
               for step, (_, docs) in enumerate(steps)]
    # A step's documents are what it left and what the next one received.
    roles = F.explode(F.array(F.struct(F.col("step").alias("stage_no"), F.lit(True).alias("left")),
                              F.struct((F.col("step") + 1).alias("stage_no"), F.lit(False).alias("left"))))
    rows = reduce(DataFrame.unionByName, counted).select("source", "documents", "words", roles.alias("r")
                                                         ).select("source", "documents", "words", "r.*")

    def total(column, left):
        return F.coalesce(F.sum(F.when(F.col("left") == left, F.col(column))), F.lit(0))

    names = F.array(*[F.lit(name) for name, _ in steps])
    return (rows.where(F.col("stage_no").between(1, len(steps) - 1)).groupBy("stage_no", "source").agg(
        (total("documents", False) - total("documents", True)).alias("documents_removed"),
        (total("words", False) - total("words", True)).alias("words_removed"),
        total("documents", True).alias("documents_left"), total("words", True).alias("words_left"))
        .withColumn("stage", names[F.col("stage_no")])
        .select("stage_no", "stage", "source", "documents_removed", "words_removed", "documents_left",
                "words_left"))
