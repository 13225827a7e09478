"""Relational database sink: staging tables written over JDBC in fixed-size batches.

Rows are inserted ``batch_size`` per statement batch, over at most
``max_connections`` concurrent connections (the frame is coalesced to that
many partitions, each holding one connection). Credentials travel only in
the connection properties and are never logged; log lines name the table
and the URL without its user-information part.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def redact(url: str) -> str:
    """A JDBC URL without credentials (user:password@ and password= parameters)."""
    url = re.sub(r"//[^/@]*@", "//", url)
    return re.sub(r"(?i)(password|pwd|user)=[^;&]*", r"\1=***", url)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "overwrite", batch_size: int = 1000,
               max_connections: int = 8) -> int:
    """Write ``df`` to ``table``; returns the row count read back from the database."""
    log.info("writing %s to %s", table, redact(url))
    (df.coalesce(max_connections).write.mode(mode)
     .option("batchsize", batch_size)
     .option("numPartitions", max_connections)
     .option("truncate", "true")
     .jdbc(url, table, properties=properties))
    return read_jdbc(df.sparkSession, url, table, properties).count()


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
