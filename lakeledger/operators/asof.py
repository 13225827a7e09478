"""As-of joins: give each row its key's last event up to the row's time, or the next one after it.

A window over each key would put all rows of a busy key into one task. Here every key's
timeline is cut into days that are processed in parallel. What a day needs from the others is only
their nearest event, which comes from one summary row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def last_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                out: str) -> DataFrame:
    """Add ``out``: the latest event of the row's ``key`` at or before ``row_time``, as a struct.

    ``events`` holds ``key``, ``event_time`` and further columns. Among events at the same time the
    greatest in those columns, in their order, counts. ``out`` is NULL for rows without a key, a
    time or an earlier event; no row is lost.
    """
    within = Window.partitionBy("_key", "_day").orderBy("_time")
    earlier = Window.partitionBy("_key").orderBy("_day")
    return _nearest(rows, events, key, row_time, event_time, out, F.max, within, earlier)


def first_after(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                out: str) -> DataFrame:
    """Add ``out``: the earliest event of the row's ``key`` later than ``row_time``, as a struct.

    Like :func:`last_before` in all else; among events at the same time the smallest counts.
    """
    # At equal times rows come before events, so that these are not yet behind them.
    within = Window.partitionBy("_key", "_day").orderBy(
        F.desc("_time"), F.col("_event").isNotNull())
    later = Window.partitionBy("_key").orderBy(F.desc("_day"))
    return _nearest(rows, events, key, row_time, event_time, out, F.min, within, later)


def _nearest(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, out: str,
             pick, within: WindowSpec, across: WindowSpec) -> DataFrame:
    """Join each row with what ``pick`` takes of the events that both windows put before it."""
    event = F.struct(event_time, *[c for c in events.columns if c not in (key, event_time)])
    row = F.struct(*rows.columns)
    kind = {name: frame.select(c.alias("x")).schema["x"].dataType
            for name, frame, c in (("event", events, event), ("row", rows, row))}
    happened = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), event.alias("_event"),
        F.lit(None).cast(kind["row"]).alias("_row"))
    asking = rows.select(
        F.col(key).alias("_key"), F.col(row_time).alias("_time"),
        F.lit(None).cast(kind["event"]).alias("_event"), row.alias("_row"))
    timeline = happened.unionByName(asking).withColumn("_day", F.to_date("_time"))
    so_far = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    other_days = across.rowsBetween(Window.unboundedPreceding, -1)
    days = (timeline.where("_key is not null and _day is not null").groupBy("_key", "_day")
            .agg(pick("_event").alias("_nearest"))
            .select("_key", "_day", pick("_nearest").over(other_days).alias("_other_day")))
    return (timeline.withColumn("_same_day", pick("_event").over(so_far))
            .where("_row is not null").join(days, ["_key", "_day"], "left")
            .select("_row.*", F.coalesce("_same_day", "_other_day").alias(out)))
