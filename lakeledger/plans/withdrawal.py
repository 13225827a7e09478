"""Take a period's faulty deliveries back out of a loaded warehouse.

Only keys whose latest delivery is withdrawn change: an earlier delivery shows again, or the row
goes. These keys are few next to the tables, so each table is its other rows plus the restored
ones. Rows that stay keep their surrogate key, and facts lose the keys of dimension rows that go.
One commit publishes all six tables. The cleaned staging tables follow it, so that a run that
stops in between can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.latest import latest_per_key
from ..operators.quality import REJECT_SCHEMA
from ..schemas import (
    DELIVERY_ORDER,
    DIMENSIONS,
    FACTS,
    STAGING_TABLES,
    WAREHOUSE_KEYS,
)
from . import star
from .lakehouse import DATASET_ORDER, Lakehouse
from .staging import SPECS, check_frame

#: Per table: the dataset it comes from and the attributes that a staged row gives it.
SOURCES = {
    "dim_customer": ("customers", star.customer_rows),
    "dim_product": ("products", star.product_rows),
    "dim_payment": ("payments", star.payment_rows),
    "fact_orders": ("orders", lambda staged: staged),
    "fact_events": ("events", lambda staged: staged),
}

#: Per fact: its dimensions, with the staged column that names the dimension's row.
FACT_KEYS = {
    "fact_orders": {"dim_customer": "customer_id", "dim_product": "product_id",
                    "dim_payment": "payment_id", "dim_date": "order_date"},
    "fact_events": {"dim_customer": "user_id", "dim_date": "event_date"},
}


def earlier_deliveries(staged: DataFrame, key: str, withdrawn) -> DataFrame:
    """Keys whose latest delivery is withdrawn, with their latest remaining one in ``row``, or NULL."""
    touched = staged.where(withdrawn).select(key).distinct()
    history = staged.join(touched, key, "left_semi")
    row = F.struct(*DELIVERY_ORDER, *[c for c in staged.columns if c not in (key, *DELIVERY_ORDER)])
    return (history.groupBy(key).agg(
        F.max(F.struct(*DELIVERY_ORDER, withdrawn.alias("gone"))).alias("last"),
        F.max(F.when(~withdrawn, row)).alias("row")).where("last.gone").select(key, "row"))


def _without_dates(dates: DataFrame, orders: DataFrame, withdrawn) -> DataFrame:
    """Dates that only withdrawn orders named, as (date, NULL row)."""
    gone = star.order_dates(orders.where(withdrawn)).join(
        star.order_dates(orders.where(~withdrawn)), "date", "left_anti")
    return gone.join(dates.select("date"), "date", "left_semi").withColumn("row", F.lit(None).cast("string"))


def _new_rows(name: str, old: DataFrame, changed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The restored rows of a table, with the surrogate keys they had."""
    sk, key = WAREHOUSE_KEYS[name]
    kept = [c for c in (sk, "created_at", "updated_at") if c in old.columns]
    rows = changed.where("row is not null").select(key, "row.*").join(old.select(key, *kept), key)
    for dim, column in FACT_KEYS.get(name, {}).items():
        dim_sk, dim_key = WAREHOUSE_KEYS[dim]
        rows = (star.lookup_date(rows, tables[dim], column) if dim == "dim_date"
                else star.lookup(rows, tables[dim], dim_key, dim_sk, fact_key=column))
    return star.shape(rows, name)


def withdraw_deliveries(lake: Lakehouse, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Make every table as if the rows landed from ``start`` up to ``end`` had never arrived.

    Per table: business keys ``removed`` and ``restored`` to an earlier delivery, rows left, and
    NULL dimension keys left. Withdrawing a period again finds no rows and writes nothing.
    """
    spark = lake.spark
    at = F.col("ingested_at")
    withdrawn = (at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz"))
    staged = {name: lake.staged(name) for name in DATASET_ORDER}
    paths, snapshot = lake.current_paths(), lake.new_snapshot()
    tables = {name: lake.read_table(name, paths[name]) for name in DIMENSIONS + FACTS}
    anything = any(not frame.where(withdrawn).isEmpty() for frame in staged.values())
    counts = {name: (0, 0) for name in tables}
    gone: dict[str, DataFrame] = {}
    for name in DIMENSIONS + FACTS if anything else []:
        sk, key = WAREHOUSE_KEYS[name]
        if name == "dim_date":
            changed = _without_dates(tables[name], staged["orders"], withdrawn)
        else:
            dataset, attributes = SOURCES[name]
            changed = earlier_deliveries(attributes(staged[dataset]), key, withdrawn)
        changed.write.parquet(f"{snapshot}/changed/{name}")
        changed = spark.read.parquet(f"{snapshot}/changed/{name}")
        counts[name] = changed.agg(F.count_if(F.col("row").isNull()), F.count("row")).first()
        old = tables[name]
        rest = old.join(changed.select(key), key, "left_anti")
        for dim in FACT_KEYS.get(name, {}):
            dim_sk = WAREHOUSE_KEYS[dim][0]
            rest = rest.join(gone[dim].withColumn("is_gone", F.lit(True)), dim_sk, "left").withColumn(
                dim_sk, F.when(F.col("is_gone").isNull(), F.col(dim_sk))).drop("is_gone")
        new = star.shape(rest, name)
        if name != "dim_date":
            new = new.unionByName(_new_rows(name, old, changed, tables))
        if name in FACTS:
            new = new.repartitionByRange("date_sk", "customer_sk").sortWithinPartitions(
                "date_sk", "customer_sk")
        new.write.parquet(f"{snapshot}/{name}")
        gone[name] = old.join(changed.where("row is null").select(key), key, "left_semi").select(sk)
        paths[name] = [f"{snapshot}/{name}"]
        tables[name] = lake.read_table(name, paths[name])
    if anything:
        lake.verify_keys(paths)
        lake.commit([(name, folder, None, "withdrawal", None, None, None)
                     for name, folders in paths.items() for folder in folders])
        _clean_staging(lake, staged, withdrawn)
    report = []
    for name, table in tables.items():
        nulls = [F.count_if(F.col(WAREHOUSE_KEYS[dim][0]).isNull()) for dim in FACT_KEYS.get(name, {})]
        rows, missing = table.agg(F.count(F.lit(1)), reduce(lambda a, b: a + b, nulls, F.lit(0))).first()
        report.append((name, *counts[name], rows, missing))
    return spark.createDataFrame(
        report, "table_name string, removed long, restored long, rows_left long, null_keys long")


def _clean_staging(lake: Lakehouse, staged: dict[str, DataFrame], withdrawn) -> None:
    """Publish the staging tables and their rejects without the withdrawn rows."""
    folder = f"{lake.root}/staging/{uuid.uuid4().hex[:16]}"
    state = dict(lake.staging_state(), rejects=f"{folder}/rejects")
    rejects = lake.spark.createDataFrame([], REJECT_SCHEMA)
    for name, frame in staged.items():
        state[name] = f"{folder}/{STAGING_TABLES[name]}"
        frame.where(~withdrawn).write.parquet(state[name])
        rejects = rejects.unionByName(check_frame(
            lake.spark.read.schema(frame.schema).parquet(state[name]), SPECS[name]))
    rejects.write.parquet(state["rejects"])
    lake.publish_staging(state)
