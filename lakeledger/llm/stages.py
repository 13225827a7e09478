"""Stages of the corpus pipeline: (spark, documents, folder of side tables) -> documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.decontamination import without_leaks
from lakeledger.llm.jobs import QUALITY_THRESHOLD
from lakeledger.llm.mixing import mix_documents
from lakeledger.llm.quality import score_quality, train_quality
from lakeledger.llm.repeats import remove_repeats
from lakeledger.llm.simhash import one_per_group
from lakeledger.session import data_file


#: Bytes that about 50 words take up. Passages this long are cut if they occur more than once.
PASSAGE_BYTES = 288


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with all columns but id and text in one, so that no operator meets their names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct("doc_id", *others).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of packed documents, in their order."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = train_quality(docs, spark.read.parquet(data_file(folder, "labels")))
    return _unpacked(score_quality(_packed(docs), model).where(
        F.col("quality_score") >= QUALITY_THRESHOLD), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _unpacked(one_per_group(_packed(docs)), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share or repeat; those left empty go.

    Characters that a cut went through are dropped with the passage. A column ``n_chars`` is
    brought up to date.
    """
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.replace(
        F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    cut = remove_repeats(_packed(docs), PASSAGE_BYTES).withColumn("text", text).where(
        "size(removed) = 0 or length(text) > 0")
    kept = _unpacked(cut, docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if (
        "n_chars" in docs.columns) else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _unpacked(without_leaks(_packed(docs), spark.read.parquet(
        data_file(folder, "benchmark"))), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many copies and words of each document the training mix takes."""
    return mix_documents(docs)
