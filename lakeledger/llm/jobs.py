"""The operators applied to whole tables: one function per job, ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.decontamination import leaked_passages
from lakeledger.llm.labelled import fold
from lakeledger.llm.language import score_language
from lakeledger.llm.licences import scan_licences
from lakeledger.llm.mixing import mix_documents
from lakeledger.llm.neighbours import nearest
from lakeledger.llm.pages import extract_text, train_pages
from lakeledger.llm.quality import score_quality, train_quality
from lakeledger.llm.repeats import remove_repeats
from lakeledger.llm.resampling import draw_documents
from lakeledger.llm.simhash import near_duplicates
from lakeledger.llm.toxicity import score_toxicity, train_toxicity
from lakeledger.session import data_file

QUALITY_THRESHOLD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(data_file(folder, name))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three folds out of four."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scored = score_quality(documents.select("doc_id", "text"), train_quality(documents, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                          .alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds out of five."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all repeated 400-byte strings are cut."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, run) -> n + run.end - run.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with edit distance and place in words."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    leaks = leaked_passages(documents, _table(spark, folder, "benchmark"))
    return (documents.select("doc_id", F.xxhash64("text").alias("text_key"))
            .join(leaks, "text_key").drop("text_key"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes of every document."""
    return mix_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licences(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_pages(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"),
        F.length("main_text").cast("long").alias("n_chars"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine folds out of ten."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_language(documents, documents.where(fold("doc_id", 10) != 0))
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the documents that looks most like the benchmark, with all weights."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return draw_documents(documents, _table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
