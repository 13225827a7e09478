"""The whole job in one application: raw deliveries to staging, warehouse and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .lakehouse import Lakehouse
from .reports import REPORTS, run_report
from .staging import write_table

log = logging.getLogger(__name__)

RUN_SCHEMA = StructType([StructField("report", StringType()),
                         StructField("rows", LongType())])


class StageFailed(RuntimeError):
    """A staging table failed to load, so the run stopped before the warehouse."""


def run_etl(lake: Lakehouse) -> DataFrame:
    """Stage, build the warehouse, write every report; rows per report.

    Any failed stage stops the run with an error; the previously published
    warehouse stays readable because a build publishes only at its end.
    """
    outcome = lake.load_staging()
    failed = outcome.where(F.col("status") == "failed").select("table_name").collect()
    if failed:
        raise StageFailed(f"staging failed for {[r['table_name'] for r in failed]}")
    lake.build()
    tables = lake.tables()
    counts = []
    for name in REPORTS:
        rows, _ = write_table(run_report(name, tables), f"{lake.root}/reports/{name}",
                              skip_empty=False)
        log.info("report %s: %d rows", name, rows)
        counts.append((name, rows))
    return lake.spark.createDataFrame(counts, RUN_SCHEMA)
