"""Surrogate keys: unique, positive ``bigint`` values.

:func:`unique_keys` numbers rows inside the job that writes them: the row's
partition and position within its (deterministically sorted) partition give
``monotonically_increasing_id``, so a retried task reproduces its keys and no
extra pass over the data is needed. The values are unique but not dense.

:func:`assign_surrogate_keys` gives dense keys in a chosen sort order, used
where the numbering must not depend on how the work was split (incremental
loads applied in chunks of any size).

A global ``row_number()`` would pull every row into one partition. Instead the
rows are range-partitioned on the sort columns and sorted within partitions;
each row's position inside its partition comes from
``monotonically_increasing_id`` and each partition's offset from a count per
partition. The partition counts form a table with one row per partition, so
it is small by construction and safe to broadcast. The ranged rows are
checkpointed first, which fixes partition contents for both passes and cuts
the lineage. The resulting key equals the row's position in the sort order,
whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def unique_keys(df: DataFrame, sort_within: list[str], sk: str,
                start: int | Column = 0) -> DataFrame:
    """Add ``sk``: unique positive keys above ``start``, assigned in the writing job.

    Rows are sorted within their partitions on ``sort_within`` (which must
    identify rows uniquely) so that a recomputed partition numbers its rows
    the same way.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (df.sortWithinPartitions(*sort_within)
            .withColumn(sk, (start_col + F.monotonically_increasing_id() + 1).cast("long")))


def assign_surrogate_keys(df: DataFrame, order_by: list[str], sk: str,
                          start: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``sk`` = ``start`` + 1-based position of the row in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to be
    reproducible. ``start`` is the largest key already in use (0 for a new
    table), so new keys never collide with existing ones.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_sk_pid", pid)
              .withColumn("_sk_pos", F.monotonically_increasing_id()
                          - pid.cast("long") * F.lit(1 << 33)))
    ranged = ranged.checkpoint(eager=True)
    before = Window.orderBy("_sk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_sk_pid").agg(F.count(F.lit(1)).alias("_sk_n"))
               .select("_sk_pid", F.coalesce(F.sum("_sk_n").over(before), F.lit(0))
                       .alias("_sk_off")))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_sk_pid")
            .withColumn(sk, (start_col + F.col("_sk_off") + F.col("_sk_pos") + 1).cast("long"))
            .drop("_sk_pid", "_sk_pos", "_sk_off"))


def running_total_before(df: DataFrame, order_by: list, weight: str, out: str,
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows before this one in ``order_by`` order.

    Distributed prefix sum: rows are range-partitioned on the sort columns
    and checkpointed, each partition's running sum is a window over that
    partition alone, and partition offsets come from a per-partition total
    (one row per partition, broadcast). ``order_by`` may hold Column sort
    expressions such as ``F.desc(c)``; it must order rows uniquely.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
              .withColumn("_rt_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_rt_pid").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.orderBy("_rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_rt_pid").agg(F.sum(weight).alias("_rt_total"))
               .select("_rt_pid", F.coalesce(F.sum("_rt_total").over(before), F.lit(0))
                       .alias("_rt_off")))
    return (ranged.withColumn("_rt_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
            .join(F.broadcast(offsets), "_rt_pid")
            .withColumn(out, (F.col("_rt_off") + F.col("_rt_local")).cast("long"))
            .drop("_rt_pid", "_rt_local", "_rt_off"))
