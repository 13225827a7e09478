"""Where staging, rejects and warehouse tables live, and how a warehouse is published.

A :class:`Lakehouse` owns one root folder on shared storage:

- ``staging/stg_<dataset>`` and ``staging/rejects``: the staged deliveries and
  their data-quality rejects;
- ``warehouse/snapshots/<id>/<table>``: immutable table versions;
- ``warehouse/_log/seq=<n>``: the commit log. Each commit is a small JSON
  table naming the current folder of every warehouse table, written only
  after all its tables are written. Readers follow the highest sequence
  number, so a failed or interrupted build never becomes visible and the
  earlier warehouse stays readable.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..operators.quality import REJECT_SCHEMA
from ..schemas import (
    DIMENSIONS,
    FACTS,
    STAGING_SCHEMAS,
    STAGING_TABLES,
    WAREHOUSE_KEYS,
    WAREHOUSE_SCHEMAS,
)
from ..session import data_file, input_version, path_exists, work_path
from . import star
from .staging import LOAD_SCHEMA, SPECS, check_frame, stage_frame, write_table
from ..sources.raw import read_raw

log = logging.getLogger(__name__)

LOG_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("path", StringType()),
    StructField("rows", LongType()),
    StructField("kind", StringType()),
    StructField("batch_date", DateType()),
    StructField("inserted", LongType()),
    StructField("updated", LongType()),
])

COMMIT_SCHEMA = StructType(LOG_SCHEMA.fields + [StructField("seq", LongType())])

BUILD_SCHEMA = StructType([StructField("table_name", StringType()),
                           StructField("rows", LongType())])

RESET_SCHEMA = StructType([StructField("table_name", StringType()),
                           StructField("rows", LongType()),
                           StructField("columns", IntegerType())])

DATASET_ORDER = ["customers", "products", "orders", "payments", "events"]


def utc_now() -> dt.datetime:
    """The current UTC wall clock, to the second, without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class PublishBlocked(RuntimeError):
    """A built warehouse failed its key checks and was not published."""


STAGING_LOG_SCHEMA = "seq long, name string, value string"


class StagingFailed(RuntimeError):
    """A staging table failed to load; the last complete staging run stays in use."""


class Lakehouse:
    """Staging and warehouse tables of one delivery folder under ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self._staging: dict[str, str] | None = None
        self._staging_seq = 0

    _instances: dict[tuple[str, str], "Lakehouse"] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> "Lakehouse":
        """The lakehouse of a delivery folder in this application's work area."""
        key = (spark.sparkContext.applicationId, source)
        if key not in cls._instances:
            digest = hashlib.sha1(source.encode()).hexdigest()[:12]
            cls._instances[key] = cls(spark, source, work_path(spark, "lakehouse", digest))
        return cls._instances[key]

    # ---- staging -----------------------------------------------------------------

    @property
    def staging_log(self) -> str:
        return f"{self.root}/staging/_published"

    def staging_state(self) -> dict[str, str]:
        """Folder of every staging table of the last complete run, and the input it read."""
        if self._staging is None and path_exists(self.spark, self.staging_log):
            rows = self.spark.read.schema(STAGING_LOG_SCHEMA).json(self.staging_log)
            last = rows.agg(F.max("seq")).first()[0]
            self._staging = {r["name"]: r["value"] for r in rows.where(F.col("seq") == last)
                             .collect()}
            self._staging_seq = last or 0
        return self._staging or {}

    def publish_staging(self, state: dict[str, str]) -> None:
        self.staging_state()
        seq = self._staging_seq + 1
        (self.spark.createDataFrame([(seq, k, v) for k, v in state.items()], STAGING_LOG_SCHEMA)
         .coalesce(1).write.mode("append").json(self.staging_log))
        self._staging, self._staging_seq = state, seq

    def input_version(self) -> str:
        return input_version(self.spark, [data_file(self.source, f"raw_{name}")
                                          for name in DATASET_ORDER])

    def load_staging(self, mode: str = "overwrite") -> DataFrame:
        """Stage the five datasets, then write their rejects from the staged tables.

        One row per staging table: rows written and status ``written``,
        ``skipped`` (empty input; the old table stays) or ``failed`` (the
        other tables still load). Tables go to a new folder, which is published
        only if none failed; until then readers keep the last complete run.
        """
        before = self.staging_state()
        state = {"input": self.input_version()}
        folder = f"{self.root}/staging/{uuid.uuid4().hex[:16]}"
        outcomes, rejects = [], []
        for name in DATASET_ORDER:
            table = STAGING_TABLES[name]
            path = before[name] if mode == "append" and name in before else f"{folder}/{table}"
            try:
                raw = read_raw(self.spark, self.source, name)
                probe = read_raw(self.spark, self.source, name, spread_rows=False)
                rows, status = write_table(stage_frame(raw, SPECS[name]), path, mode,
                                           empty_probe=probe)
                if status == "skipped" and name in before:
                    path = before[name]
                elif status == "skipped":
                    self.spark.createDataFrame([], STAGING_SCHEMAS[name]).write.parquet(path)
                state[name] = path
                written = self.spark.read.schema(STAGING_SCHEMAS[name]).parquet(path)
                rejects.append(check_frame(written, SPECS[name]))
                if name == "customers":
                    invalid = written.where(~F.col("email_valid")).count()
                    log.info("customers with an invalid email: %d", invalid)
            except Exception as exc:  # reported as failed; the other tables still run
                log.error("staging of %s failed: %s", table, exc)
                rows, status = 0, "failed"
            outcomes.append((table, rows, status))
        if all(status != "failed" for _, _, status in outcomes):
            gathered = self.spark.createDataFrame([], REJECT_SCHEMA)
            for r in rejects:
                gathered = gathered.unionByName(r)
            state["rejects"] = f"{folder}/rejects"
            gathered.write.parquet(state["rejects"])
            self.publish_staging(state)
        return self.spark.createDataFrame(outcomes, LOAD_SCHEMA)

    def ensure_staged(self) -> None:
        """Stage the deliveries unless that was done since they last changed."""
        if self.staging_state().get("input") == self.input_version():
            return
        failed = self.load_staging().where(F.col("status") == "failed").collect()
        if failed:
            raise StagingFailed(f"staging failed for {[r['table_name'] for r in failed]}")

    def staged(self, dataset: str) -> DataFrame:
        """A staging table of the last complete run."""
        return self.spark.read.schema(STAGING_SCHEMAS[dataset]).parquet(
            self.staging_state()[dataset])

    def rejects(self) -> DataFrame:
        self.ensure_staged()
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self.staging_state()["rejects"])

    # ---- warehouse ---------------------------------------------------------------

    @property
    def log_path(self) -> str:
        return f"{self.root}/warehouse/_log"

    def new_snapshot(self) -> str:
        return f"{self.root}/warehouse/snapshots/{uuid.uuid4().hex[:16]}"

    def commits(self) -> DataFrame | None:
        """All commit records with their sequence number, or None before the first."""
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)

    def last_sequence(self) -> int:
        commits = self.commits()
        if commits is None:
            return 0
        return int(commits.agg(F.max("seq")).first()[0] or 0)

    def current_paths(self) -> dict[str, list[str]]:
        """Folders of every warehouse table in the latest commit.

        A table is one folder after a full build and one folder per insert
        month after incremental loads; its rows are the union of its folders.
        """
        commits = self.commits()
        if commits is None:
            return {}
        latest = commits.agg(F.max("seq")).first()[0]
        rows = (commits.where((F.col("seq") == latest) & F.col("path").isNotNull())
                .select("table_name", "path").collect())
        paths: dict[str, list[str]] = {}
        for r in rows:
            paths.setdefault(r["table_name"], []).append(r["path"])
        return {name: sorted(folders) for name, folders in paths.items()}

    def read_table(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(*folders)

    def commit(self, records: list[tuple]) -> int:
        """Publish a set of table folders (and batch reports) as the next commit.

        The record is one file, so it appears whole or not at all. A folder left by
        a run that stopped while writing it holds no record and is used again.
        """
        seq = self.last_sequence() + 1
        (self.spark.createDataFrame(records, LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.log_path}/seq={seq}"))
        return seq

    def table(self, name: str) -> DataFrame:
        """A published warehouse table; builds the warehouse first if none exists."""
        return self.tables()[name]

    def tables(self) -> dict[str, DataFrame]:
        """All published warehouse tables; builds the warehouse first if none exists."""
        paths = self.current_paths()
        if not all(name in paths for name in DIMENSIONS + FACTS):
            self.build()
            paths = self.current_paths()
        return {name: self.read_table(name, paths[name]) for name in DIMENSIONS + FACTS}

    def ensure_built(self) -> None:
        if not self.current_paths():
            self.build()

    def branch(self, root: str, with_staging: bool = False) -> "Lakehouse":
        """A new warehouse that starts from this one's current tables, without copying them.

        With ``with_staging`` it starts from this one's staging tables, too.
        """
        other = Lakehouse(self.spark, self.source, root)
        other.commit([(name, folder, None, "branch", None, None, None)
                      for name, folders in self.current_paths().items() for folder in folders])
        if with_staging:
            other.publish_staging(dict(self.staging_state()))
        return other

    def write_empty(self, folder: str, name: str) -> None:
        schema = WAREHOUSE_SCHEMAS[name]
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}")

    def build(self, load_ts: dt.datetime | None = None, check: bool = True) -> DataFrame:
        """Full refresh: stage if needed, write four dimensions, then two facts, then publish.

        Every table of the new warehouse is first created empty in a fresh
        snapshot folder. Dimensions are written and read back before the
        facts look them up, so fact keys agree with the stored dimensions.
        With ``check`` the snapshot's business keys are verified (no NULL,
        no repeats) before it is published. Returns rows written per table.
        """
        self.ensure_staged()
        load_ts = load_ts or utc_now()
        snap = self.new_snapshot()
        for name in DIMENSIONS + FACTS:
            self.write_empty(snap, name)
        stg = {name: self.staged(name) for name in DATASET_ORDER}
        counts: dict[str, int] = {}

        def save(name: str, df: DataFrame) -> DataFrame:
            counts[name] = write_table(df, f"{snap}/{name}", skip_empty=False)[0]
            return self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(f"{snap}/{name}")

        customers = save("dim_customer", star.build_dim_customer(stg["customers"], load_ts))
        products = save("dim_product", star.build_dim_product(stg["products"], load_ts))
        dates = save("dim_date", star.build_dim_date(stg["orders"]))
        payments = save("dim_payment", star.build_dim_payment(stg["payments"], load_ts))
        save("fact_orders", star.build_fact_orders(
            stg["orders"], customers, products, dates, payments, load_ts))
        save("fact_events", star.build_fact_events(stg["events"], customers, dates, load_ts))
        paths = {name: f"{snap}/{name}" for name in DIMENSIONS + FACTS}
        if check:
            self.verify_keys(paths)
        self.commit([(name, paths[name], counts[name], "build", None, None, None)
                     for name in DIMENSIONS + FACTS])
        return self.spark.createDataFrame(
            [(name, counts[name]) for name in DIMENSIONS + FACTS], BUILD_SCHEMA)

    def verify_keys(self, paths: dict[str, str | list[str]]) -> None:
        """Refuse to publish tables with NULL or repeated business keys or NULL surrogate keys.

        Surrogate keys are unique by construction; business keys are
        verified with one distinct count per table.
        """
        for name, path in paths.items():
            sk, key = WAREHOUSE_KEYS[name]
            folders = [path] if isinstance(path, str) else path
            stats = (self.read_table(name, folders)
                     .agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("keys"),
                          F.count(sk).alias("sks"),
                          F.count_distinct(key).alias("distinct_keys"))
                     .first())
            if not (stats["n"] == stats["keys"] == stats["sks"] == stats["distinct_keys"]):
                raise PublishBlocked(f"{name}: key violations {stats.asDict()}")

    def reset(self) -> DataFrame:
        """Drop and recreate all staging and warehouse tables empty.

        Staging tables are overwritten with empty tables of their declared
        schema; an empty warehouse snapshot is published. One row per table
        with its row count (0) and declared column count.
        """
        out = []
        folder = f"{self.root}/staging/{uuid.uuid4().hex[:16]}"
        state = {"input": "", "rejects": f"{folder}/rejects"}
        for name in DATASET_ORDER:
            schema = STAGING_SCHEMAS[name]
            state[name] = f"{folder}/{STAGING_TABLES[name]}"
            self.spark.createDataFrame([], schema).write.parquet(state[name])
            out.append((STAGING_TABLES[name], state[name], len(schema.fields)))
        self.spark.createDataFrame([], REJECT_SCHEMA).write.parquet(state["rejects"])
        self.publish_staging(state)
        snap = self.new_snapshot()
        for name in DIMENSIONS + FACTS:
            self.write_empty(snap, name)
            out.append((name, f"{snap}/{name}", len(WAREHOUSE_SCHEMAS[name].fields)))
        self.commit([(name, f"{snap}/{name}", 0, "reset", None, None, None)
                     for name in DIMENSIONS + FACTS])
        rows = [(name, self.spark.read.parquet(path).count(), columns)
                for name, path, columns in out]
        return self.spark.createDataFrame(rows, RESET_SCHEMA)
