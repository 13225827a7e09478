"""Continuous processing of delivery feeds with Structured Streaming.

A feed is a folder into which delivery files (parquet, raw schema) land; the
stream picks them up in landing order. Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off. Sinks are
written per micro-batch with ``foreachBatch`` to a folder named by the batch
id in overwrite mode: a batch replayed after a failure rewrites the same
folder, so nothing is lost or counted twice.

Two patterns are used:

- streaming aggregation (quality monitor): the aggregation state lives in the
  state store, each micro-batch emits the groups it changed, and the final
  table keeps each group's last emitted value;
- change logs (current order state, event fact, hourly revenue, sessions, event counts):
  each micro-batch appends the latest delivery of every key it saw; the
  current table is the latest entry per key, so late, repeated and
  out-of-order deliveries resolve exactly as in batch processing, and
  results that depend on the whole history (sessions merged by a late
  event, revenue moved by a correction) are derived from that state.
  Each run compacts the log into a base snapshot of the current state, so
  reads cost the state plus the micro-batches since the last compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clean_dates
from ..operators.latest import latest_per_key
from ..operators.quality import check_row_rules, summarize_rejects
from ..operators.sessions import sessions
from ..plans import star
from ..plans.staging import SPECS, stage_frame
from ..schemas import DELIVERY_ORDER, RAW_SCHEMAS
from ..session import child_names, path_exists


def delivery_stream(spark: SparkSession, feed: str, dataset: str,
                    files_per_trigger: int = 1) -> DataFrame:
    """A stream of raw delivery rows from the files landing in ``feed``."""
    return (spark.readStream.schema(RAW_SCHEMAS[dataset])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(feed))


def run_available(stream: DataFrame, checkpoint: str, sink, output_mode: str = "append",
                  stop_after: int | None = None) -> None:
    """Process everything available in the feed, then stop (restartable).

    ``stop_after`` stops sooner, once that many micro-batches are finished, whatever the next one is
    doing; the next run on the same checkpoint goes on from there.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink)
             .trigger(availableNow=True)
             .start())
    if stop_after is not None:
        while not query.awaitTermination(0.1):
            if len(query.recentProgress) >= stop_after:
                query.stop()
    query.awaitTermination()


def batch_writer(folder: str, prepare=None):
    """A ``foreachBatch`` sink writing each micro-batch to ``folder/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def _read_log(spark: SparkSession, folder: str, schema_of: DataFrame) -> DataFrame:
    if path_exists(spark, folder):
        return spark.read.parquet(folder)
    return spark.createDataFrame([], schema_of.schema).withColumn(
        "batch_id", F.lit(None).cast("int"))


def _latest_base(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The newest complete compacted state and the last micro-batch it includes (-1 if none)."""
    complete = [int(name.split("=")[1]) for name in child_names(spark, f"{root}/base")
                if path_exists(spark, f"{root}/base/{name}/_SUCCESS")]
    if not complete:
        return None, -1
    return spark.read.parquet(f"{root}/base/upto={max(complete)}"), max(complete)


def latest_state(spark: SparkSession, root: str, key: str, empty: DataFrame) -> DataFrame:
    """Latest entry per key: the compacted base plus the micro-batches after it."""
    base, upto = _latest_base(spark, root)
    changes = (_read_log(spark, f"{root}/changes", empty)
               .where(F.col("batch_id") > upto).drop("batch_id"))
    if base is not None:
        changes = base.unionByName(changes)
    return latest_per_key(changes, key)


def compact(spark: SparkSession, root: str, key: str, empty: DataFrame) -> DataFrame:
    """Fold the change log into a new base snapshot and return the current state.

    The snapshot is tagged with the last micro-batch it includes, so later
    reads skip the older batch folders by partition pruning. A snapshot cut off
    before its completion marker is ignored and written again.
    """
    upto = _read_log(spark, f"{root}/changes", empty).agg(F.max("batch_id")).first()[0]
    state = latest_state(spark, root, key, empty)
    if upto is None:
        return state
    path = f"{root}/base/upto={int(upto)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- change logs -----------------------------------------------------------------

def stream_latest_deliveries(spark: SparkSession, feed: str, dataset: str, root: str,
                             files_per_trigger: int = 1) -> None:
    """Append each micro-batch's latest staged delivery per key to ``root/changes``."""
    spec = SPECS[dataset]
    staged = stage_frame(delivery_stream(spark, feed, dataset, files_per_trigger), spec)
    run_available(staged, f"{root}/_checkpoint",
                  batch_writer(f"{root}/changes", lambda b: latest_per_key(b, spec.key)))


def _staged_empty(spark: SparkSession, dataset: str) -> DataFrame:
    return stage_frame(spark.createDataFrame([], RAW_SCHEMAS[dataset]), SPECS[dataset])


def current_state(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The latest delivery of every key recorded in a change log (compacted)."""
    return compact(spark, root, SPECS[dataset].key, _staged_empty(spark, dataset))


def orders_current_state(spark: SparkSession, feed: str, root: str,
                         files_per_trigger: int = 1) -> DataFrame:
    """Current state of every order (its latest delivery, staged), written under ``root``."""
    stream_latest_deliveries(spark, feed, "orders", root, files_per_trigger)
    return current_state(spark, root, "orders")


def orders_with_deliveries(spark: SparkSession, feed: str, root: str, files_per_trigger: int = 1,
                           stop_after: int | None = None) -> DataFrame:
    """Current state of every order and ``rows_seen``, the rows that the feed delivered for it.

    Each micro-batch logs both per order under its own id. A batch that was cut off is written anew by
    the next run, so every delivered row counts once however often the stream stops. The current
    table is written under ``root/current`` and returned.
    """
    staged = stage_frame(delivery_stream(spark, feed, "orders", files_per_trigger), SPECS["orders"])
    columns = [c for c in staged.columns if c != "order_id"]
    latest = F.struct(*DELIVERY_ORDER, *[c for c in columns if c not in DELIVERY_ORDER])

    def count(batch: DataFrame) -> DataFrame:
        return batch.where("order_id is not null").groupBy("order_id").agg(
            F.max(latest).alias("latest"), F.count(F.lit(1)).alias("rows_seen"))

    run_available(staged, f"{root}/_checkpoint", batch_writer(f"{root}/changes", count),
                  stop_after=stop_after)
    log = _read_log(spark, f"{root}/changes", count(_staged_empty(spark, "orders")))
    state = log.groupBy("order_id").agg(F.max("latest").alias("latest"),
                                        F.sum("rows_seen").alias("rows_seen"))
    state.select("order_id", *[f"latest.{c}" for c in columns], "rows_seen").write.mode(
        "overwrite").parquet(f"{root}/current")
    return spark.read.parquet(f"{root}/current")


def revenue_by_hour(spark: SparkSession, feed: str, root: str,
                    files_per_trigger: int = 1) -> DataFrame:
    """Orders and revenue per hour of order time, each order counted once as last delivered."""
    orders = orders_current_state(spark, feed, root, files_per_trigger)
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(F.date_trunc("hour", "order_date").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))


def events_fact(spark: SparkSession, feed: str, root: str, dim_customer: DataFrame,
                dim_date: DataFrame, files_per_trigger: int = 1) -> DataFrame:
    """The event fact kept from the clickstream feed, keys looked up when applied.

    Each micro-batch looks up the customer and date keys of its events in the
    dimensions as they are at that moment and logs the result; the fact is
    the latest logged row per event.
    """
    staged = stage_frame(delivery_stream(spark, feed, "events", files_per_trigger),
                         SPECS["events"])

    def apply(batch: DataFrame) -> DataFrame:
        latest = latest_per_key(batch, "event_id")
        looked = star.lookup(latest, dim_customer, "customer_id", "customer_sk",
                             fact_key="user_id")
        return star.lookup_date(looked, dim_date, "event_date")

    run_available(staged, f"{root}/_checkpoint", batch_writer(f"{root}/changes", apply))
    changes = spark.read.parquet(f"{root}/changes")
    empty = spark.createDataFrame([], changes.drop("batch_id").schema)
    return compact(spark, root, "event_id", empty).select(
        "event_id", "customer_sk", "date_sk", "event_type", "event_category", "page_visited",
        "duration_seconds", "device_type", "browser")


def sessions_from_feed(spark: SparkSession, feed: str, root: str, gap_seconds: int = 1800,
                       files_per_trigger: int = 1) -> DataFrame:
    """Sessions over the latest delivery of every event seen so far.

    Late events can merge or split sessions anywhere in a user's history, so
    sessions are derived from the event state rather than emitted once.
    """
    stream_latest_deliveries(spark, feed, "events", root, files_per_trigger)
    events = current_state(spark, root, "events")
    timed = events.where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
    return sessions(timed, "user_id", "event_date", "page_visited", "event_type",
                    gap_seconds).select("user_id", "session_start", "session_end", "events",
                                        "pages", "has_purchase")


# ---- streaming aggregations ------------------------------------------------------

def _last_emitted(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Each group's value from the last micro-batch that emitted it."""
    updates = spark.read.parquet(folder)
    packed = F.struct(F.col("batch_id"), *[F.col(c) for c in updates.columns
                                            if c not in keys and c != "batch_id"])
    latest = updates.groupBy(*keys).agg(F.max(packed).alias("_last"))
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def event_counts(spark: SparkSession, feed: str, root: str,
                 files_per_trigger: int = 1) -> DataFrame:
    """Distinct events per hour of event time and event type.

    Each micro-batch logs the distinct (event, hour, type) it saw. Counting them over the log
    takes rows however late they land, and needs no state store.
    """
    raw = delivery_stream(spark, feed, "events", files_per_trigger)
    timed = (raw.where(F.col("event_id").isNotNull())
             .select("event_id", "event_type", F.date_trunc("hour", clean_dates("event_date"))
                     .cast("timestamp_ntz").alias("window_start"))
             .where(F.col("window_start").isNotNull()))
    run_available(timed, f"{root}/_checkpoint",
                  batch_writer(f"{root}/changes", lambda batch: batch.distinct()))
    seen = _read_log(spark, f"{root}/changes", timed).drop("batch_id").distinct()
    return (seen.groupBy("window_start", "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def quality_monitor(spark: SparkSession, feeds: dict[str, str], root: str,
                    files_per_trigger: int = 1) -> DataFrame:
    """Running counts of missing required fields and negative amounts across all feeds."""
    issues = None
    for dataset, feed in feeds.items():
        spec = SPECS[dataset]
        staged = stage_frame(delivery_stream(spark, feed, dataset, files_per_trigger), spec)
        found = check_row_rules(staged, spec.name, spec.key, spec.required, spec.ranges)
        found = found.select("table_name", "check_name", "column_name")
        issues = found if issues is None else issues.unionByName(found)
    counts = summarize_rejects(issues)
    run_available(counts, f"{root}/_checkpoint", batch_writer(f"{root}/updates"), "update")
    return _last_emitted(spark, f"{root}/updates", ["table_name", "check_name", "column_name"])

