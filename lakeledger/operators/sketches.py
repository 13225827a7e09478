"""Bounded-memory sketches: mergeable heavy hitters (Misra-Gries summaries).

Each partition reduces its values to at most ``k`` counters; the summaries
are then summed per value. A counter underestimates the true count by at
most ``n / (k + 1)`` for a partition of ``n`` rows, so the summed estimate is
low by at most ``N / (k + 1)`` over all ``N`` rows, whatever the partitioning.
Only ``k`` rows per partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_by_value


def _reduce(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {v: c - cut for v, c in counts.items() if c > cut}


def _summaries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            for value, n in batch["value"].value_counts().items():
                counts[value] = counts.get(value, 0) + int(n)
            counts = _reduce(counts, k)
        yield pd.DataFrame({"value": list(counts.keys()),
                            "count": pd.Series(list(counts.values()), dtype="int64")})
    return summarize


def heavy_hitters(df: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """Estimated counts of the most frequent non-NULL values of ``column``.

    Returns ``(value, estimate)`` for every value that survives in some
    partition summary; any value occurring more than ``N / (k + 1)`` times is
    guaranteed to appear.
    """
    values = df.select(F.col(column).cast("string").alias("value")).where("value IS NOT NULL")
    summary = values.mapInPandas(_summaries(k), "value string, count long")
    return summary.groupBy("value").agg(F.sum("count").cast("long").alias("estimate"))


ship_by_value(__name__)
