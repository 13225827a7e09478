"""Raw delivery tables: read with declared schemas and count what each source holds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from ..schemas import RAW_SCHEMAS, RAW_TABLES
from ..session import data_file

log = logging.getLogger(__name__)


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame scanned into fewer partitions than the cluster has cores.

    A large input already scans into many partitions and is returned as it
    is; a small one (a single file with one row group) would otherwise run
    all of its cleaning in one task. The round-robin repartition is
    deterministic, so a retried task sees the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_raw(spark: SparkSession, folder: str, dataset: str, *, tolerant: bool = False,
             spread_rows: bool = True) -> DataFrame:
    """Read one raw delivery table (``raw_<dataset>``) with its declared schema.

    Nothing is inferred: column names and types come from :data:`RAW_SCHEMAS`,
    so a file whose columns differ is read by name and absent columns are NULL.
    With ``tolerant`` a missing source gives an empty table and a logged error.
    ``spread_rows`` spreads a small scan over the cores (see :func:`spread`);
    leave it off for cheap probes, counts and filters applied before spreading.
    """
    schema = RAW_SCHEMAS[dataset]
    path = data_file(folder, RAW_TABLES[dataset])
    try:
        scan = spark.read.schema(schema).parquet(path)
        return spread(scan) if spread_rows else scan
    except AnalysisException as exc:
        if not tolerant:
            raise
        log.error("source %s unreadable at %s: %s", dataset, path, exc.getErrorClass())
        return spark.createDataFrame([], schema)


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five raw deliveries keyed by dataset name."""
    return {name: read_raw(spark, folder, name) for name in RAW_SCHEMAS}


EXTRACT_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("rows", LongType()),
    StructField("files", LongType()),
])


def extract_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Row and file counts of the five raw deliveries, one row per dataset.

    Each source is read with its declared schema; ``rows`` counts every row
    (repeats and NULL keys included) and ``files`` the distinct ``src_file``
    values. A missing or unreadable source is logged and reported as 0 and 0
    without stopping the others.
    """
    counts = []
    for name in RAW_SCHEMAS:
        try:
            row = (read_raw(spark, folder, name, spread_rows=False)
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct("src_file").alias("files"))
                   .first())
            counts.append((name, int(row["rows"]), int(row["files"])))
        except Exception as exc:  # the source is reported and the others continue
            log.error("source %s could not be read: %s", name, type(exc).__name__)
            counts.append((name, 0, 0))
    return spark.createDataFrame(counts, EXTRACT_SCHEMA)
