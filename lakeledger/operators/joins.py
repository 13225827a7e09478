"""Join helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that may be shipped whole to every task. The date dimension
# holds one row per calendar day with orders, far below this.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the table's counted rows are within ``limit``.

    Meant for stored tables, whose count comes from file metadata. Above the
    limit the join is left to the planner (a shuffled join).
    """
    return F.broadcast(df) if df.count() <= limit else df
