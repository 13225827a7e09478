"""Session settings and the shared work folder used to materialise intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC wall clocks, ANSI arithmetic (overflow fails
# instead of wrapping), adaptive execution for skew and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session. Only a local-mode session without it
    gets a fresh private folder, so that ``DataFrame.checkpoint`` and the work
    tables below always land on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="lakeledger-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work area of this application."""
    root = checkpoint_root(spark)
    return "/".join([root, "lakeledger", spark.sparkContext.applicationId, *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, never used path under the work area (one per call)."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders right under a path; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return ([status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path) else [])


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """Text that changes when a file under any of the paths is added, replaced or removed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(conf)
        content = fs.getContentSummary(hadoop_path)
        parts.append(f"{content.getFileCount()}:{content.getLength()}:"
                     f"{fs.getFileStatus(hadoop_path).getModificationTime()}")
    return "|".join(parts)


def durable_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work area that later applications find again."""
    return "/".join([checkpoint_root(spark), "lakeledger", "durable", *parts])


def data_file(folder: str, table: str) -> str:
    """Location of a named parquet table inside a data folder."""
    return os.path.join(folder, f"{table}.parquet")


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value, not by import.

    Per-partition pandas helpers then run on executors that do not have this
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
