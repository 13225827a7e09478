"""Deliveries that land between two runs, and runs that fail or stop, lose no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lakeledger.plans.lakehouse import Lakehouse, StagingFailed
from lakeledger.schemas import RAW_SCHEMAS


def deliver(spark, tiny, folder, after, until):
    """Add the raw rows that landed in a period to a delivery folder."""
    for name in RAW_SCHEMAS:
        rows = spark.read.parquet(os.path.join(tiny, f"raw_{name}.parquet"))
        rows.where((F.col("ingested_at") >= after) & (F.col("ingested_at") < until)).write.mode(
            "append").parquet(os.path.join(folder, f"raw_{name}.parquet"))


def test_failed_staging_keeps_the_earlier_warehouse(spark, tiny, scratch):
    source = f"{scratch}/in"
    deliver(spark, tiny, source, "2023-01-01", "2024-02-01")
    lake = Lakehouse(spark, source, f"{scratch}/lake")
    lake.build()
    before = lake.table("fact_orders").count()
    orders = f"{source}/raw_orders.parquet"
    too_large = spark.read.parquet(orders).limit(1).withColumn("total_amount", F.lit("9" * 25))
    too_large.write.mode("append").parquet(orders)
    with pytest.raises(StagingFailed):
        lake.build()
    assert before and lake.table("fact_orders").count() == before
    assert lake.staged("orders").count() > 0
