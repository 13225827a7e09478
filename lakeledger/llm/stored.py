"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeledger.session import fresh_work_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet and read it back.

    Unlike a checkpoint this is compressed and lets later steps read single columns, which
    matters for frames that carry whole texts.
    """
    path = fresh_work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
