"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where ``folder`` also
holds the side tables (labels, benchmark), and returns the documents it keeps with their
original columns; the last returns each document's share of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.llm import stages
from lakeledger.llm.removals import removed_by_stage
from lakeledger.session import data_file, fresh_work_path

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.remove_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each before the next."""
    return stored_results(spark, folder, STAGES)[-1][1]


def removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and words that each stage before the mixing removes, by source."""
    return removed_by_stage(stored_results(spark, folder, STAGES[:-1]))


def stored_results(spark: SparkSession, folder: str, stages_to_run: list) -> list[tuple[str, DataFrame]]:
    """The documents table and what each stage makes of its predecessor's result, by name."""
    docs = spark.read.parquet(data_file(folder, "documents"))
    results = [("documents", docs)]
    for name, stage in stages_to_run:
        path = fresh_work_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        results.append((name, docs))
    return results
