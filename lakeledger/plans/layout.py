"""Physical layout of published tables so that lookups skip data.

The order fact is range-partitioned and sorted on ``(date_sk, customer_sk)``,
so each file covers a narrow date range and parquet min/max statistics prune
date and customer filters. ``order_id`` gets a parquet bloom filter for point
lookups. The product dimension is stored one folder per category (partition
pruning), the customer dimension sorted by email with a bloom filter on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _bloom(writer, column: str, ndv: int = 1_000_000):
    return (writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
            .option(f"parquet.bloom.filter.expected.ndv#{column}", str(ndv)))


def write_clustered(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write fact_orders, dim_product and dim_customer in their lookup layouts."""
    paths = {name: f"{root}/{name}" for name in ("fact_orders", "dim_product", "dim_customer")}
    fact = (tables["fact_orders"].repartitionByRange("date_sk", "customer_sk")
            .sortWithinPartitions("date_sk", "customer_sk", "order_id"))
    _bloom(fact.write.mode("overwrite"), "order_id").parquet(paths["fact_orders"])
    (tables["dim_product"].repartition("category").write.mode("overwrite")
     .partitionBy("category").parquet(paths["dim_product"]))
    customers = tables["dim_customer"].repartitionByRange("email").sortWithinPartitions("email")
    _bloom(customers.write.mode("overwrite"), "email").parquet(paths["dim_customer"])
    return paths


def read_clustered(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


#: Bits per key of the curve that orders the event fact, so 16 ranges of each key.
CURVE_BITS = 4
EVENT_FILES = 64
ROWS_PER_FILE = 5_000_000


def _range_number(column: str, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` a value exceeds; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(column))),
                      F.lit(0)) if bounds else F.lit(0)


def curve_place(first: Column, second: Column, bits: int = CURVE_BITS) -> Column:
    """Place on a Z-order curve: the bits of both range numbers in turn, highest first."""
    place = F.lit(0)
    for bit in range(bits - 1, -1, -1):
        for number in (first, second):
            place = place * 2 + F.shiftright(number, bit) % 2
    return place


def write_events_by_day_and_customer(fact_events: DataFrame, root: str) -> tuple[str, str]:
    """Store the event fact so that a lookup by day and one by customer each skip most files.

    Both keys are cut into ranges with about equally many rows, and files follow a Z-order curve
    over the pairs of ranges, so each covers few days and few customers. A second table, ``files``,
    records the smallest and largest keys of every file. Returns both paths.
    """
    spark = fact_events.sparkSession
    keys = ["date_sk", "customer_sk"]
    cuts = [i / (1 << CURVE_BITS) for i in range(1, 1 << CURVE_BITS)]
    stats = fact_events.agg(F.count("*").alias("n"), *[
        F.percentile_approx(k, cuts, 1000).alias(k) for k in keys]).first()
    files = max(EVENT_FILES, -(-stats["n"] // ROWS_PER_FILE))
    place = curve_place(*[_range_number(k, stats[k] or []) for k in keys])
    (fact_events.withColumn("_place", place)
     .repartitionByRange(files, "_place", *keys, "event_sk")
     .sortWithinPartitions(*keys, "event_sk").drop("_place").write.parquet(f"{root}/fact_events"))
    stored = spark.read.parquet(f"{root}/fact_events")
    (stored.groupBy(F.col("_metadata.file_name").alias("file"))
     .agg(F.count("*").alias("rows"), *[f(k).alias(f"{name}_{k}") for k in keys
                                        for name, f in (("min", F.min), ("max", F.max))])
     .write.parquet(f"{root}/files"))
    return f"{root}/fact_events", f"{root}/files"
