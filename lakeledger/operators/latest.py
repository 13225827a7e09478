"""Latest delivery of each business key.

Deliveries are ordered by ``(ingested_at, src_file, src_line)``. The latest
row per key is taken with a ``max`` over a struct that leads with those
ordering columns: an aggregate with map-side partial aggregation, so a key
delivered millions of times is pre-reduced on every mapper instead of being
collected into one task as a window over the key would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DELIVERY_ORDER


def latest_per_key(df: DataFrame, keys: str | list[str],
                   order: list[str] | None = None, *, drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row last in ``order`` (default delivery order).

    Rows equal in the ordering columns are copies of one delivered line, so the
    choice among them does not matter. NULL keys are dropped unless asked.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = list(order or DELIVERY_ORDER)
    payload = [c for c in df.columns if c not in order and c not in keys]
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    packed = F.struct(*[F.col(c) for c in order + payload]).alias("_latest")
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return reduced.select(*[F.col(k) for k in keys],
                          *[F.col(f"_latest.{c}").alias(c) for c in order + payload]
                          ).select(*df.columns)

