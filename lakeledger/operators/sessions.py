"""Sessionization: split each user's events into sessions at gaps longer than a limit.

A plain window partitioned by user puts all of one user's events in one task;
an automated account holding a tenth of the clickstream would make that one
task the whole job. Here each user's timeline is cut into hour buckets that
are processed in parallel. The only cross-bucket information needed is the
last event time of the previous non-empty bucket and the number of sessions
started before the bucket, both computed from one summary row per
(user, bucket), which is small next to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, user: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """Tag each event with ``session_start``: the first event time of its session.

    A new session starts when the gap from the user's previous event exceeds
    ``gap_seconds``; equal times and a gap of exactly ``gap_seconds`` stay in
    the session.
    """
    bucketed = events.withColumn("_bucket", F.date_trunc("hour", ts))
    in_bucket = Window.partitionBy(user, "_bucket").orderBy(ts)
    summary = bucketed.groupBy(user, "_bucket").agg(F.max(ts).alias("_bucket_last"))
    by_bucket = Window.partitionBy(user).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_bucket_last").over(by_bucket))
    prev = F.coalesce(F.lag(ts).over(in_bucket), F.col("_prev_last"))
    flagged = (bucketed.join(summary.select(user, "_bucket", "_prev_last"), [user, "_bucket"])
               .withColumn("_new", (prev.isNull() |
                                    (F.timestamp_diff("SECOND", prev, F.col(ts)) > gap_seconds))
                           .cast("int")))
    # Start time of the latest session opened at or before each event, within the bucket.
    running = Window.partitionBy(user, "_bucket").orderBy(ts).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn(
        "_local_start", F.max(F.when(F.col("_new") == 1, F.col(ts))).over(running))
    # A bucket whose first event continues a session inherits that session's start:
    # the latest session start among earlier buckets.
    starts = flagged.groupBy(user, "_bucket").agg(
        F.max(F.when(F.col("_new") == 1, F.col(ts))).alias("_bucket_start"))
    carried = starts.withColumn("_carried", F.max("_bucket_start").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    return (flagged.join(carried.select(user, "_bucket", "_carried"), [user, "_bucket"])
            .withColumn("session_start", F.coalesce("_local_start", "_carried"))
            .drop("_bucket", "_prev_last", "_new", "_local_start", "_carried"))


def sessions(events: DataFrame, user: str = "user_id", ts: str = "event_date",
             page: str = "page_visited", kind: str = "event_type",
             gap_seconds: int = 1800) -> DataFrame:
    """One row per session: start, end, events, distinct pages and any purchase."""
    tagged = sessionize(events, user, ts, gap_seconds)
    return tagged.groupBy(user, "session_start").agg(
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(page).alias("pages"),
        F.max(F.coalesce(F.col(kind) == "purchase", F.lit(False))).alias("has_purchase"))
