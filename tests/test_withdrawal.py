"""Withdrawn deliveries leave the warehouse as if they had never arrived."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeledger.plans.lakehouse import DATASET_ORDER, Lakehouse
from lakeledger.plans.withdrawal import FACT_KEYS, withdraw_deliveries
from lakeledger.schemas import DIMENSIONS, FACTS, WAREHOUSE_KEYS

START, END = dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1)


def _by_business_keys(tables):
    """Rows of every table without load times, dimension keys replaced by what they stand for."""
    out = {}
    for name, table in tables.items():
        for dim in FACT_KEYS.get(name, {}):
            sk, key = WAREHOUSE_KEYS[dim]
            # An unknown key would show as NULL like a missing one, so it is told apart.
            table = table.withColumn(f"has_{sk}", F.col(sk).isNotNull()).join(
                tables[dim].select(sk, F.col(key).alias(f"{sk}_key")), sk, "left").drop(sk)
        table = table.drop(WAREHOUSE_KEYS[name][0], "created_at", "updated_at")
        out[name] = sorted(map(str, table.select(*sorted(table.columns)).collect()))
    return out


def _surrogates(tables, name):
    sk, key = WAREHOUSE_KEYS[name]
    return {r[0]: r[1] for r in tables[name].select(key, sk).collect()}


@pytest.fixture(scope="module")
def loaded(spark, tiny, tmp_path_factory):
    lake = Lakehouse(spark, tiny, str(tmp_path_factory.mktemp("loaded")))
    lake.build()
    return lake


def test_equals_a_build_without_the_deliveries(spark, tiny, loaded, scratch):
    for name in DATASET_ORDER:
        spark.read.parquet(f"{tiny}/raw_{name}.parquet").where(
            (F.col("ingested_at") < F.lit(START)) | (F.col("ingested_at") >= F.lit(END))
        ).write.parquet(f"{scratch}/in/raw_{name}.parquet")
    want = Lakehouse(spark, f"{scratch}/in", f"{scratch}/want")
    want.build()
    before = _by_business_keys(loaded.tables())
    lake = loaded.branch(f"{scratch}/lake", with_staging=True)
    report = {r.table_name: r for r in withdraw_deliveries(lake, START, END).collect()}

    assert _by_business_keys(lake.tables()) == _by_business_keys(want.tables())
    assert _by_business_keys(loaded.tables()) == before
    for name in DIMENSIONS + FACTS:
        old, new = _surrogates(loaded.tables(), name), _surrogates(lake.tables(), name)
        assert new.items() <= old.items()
        assert (report[name].removed, report[name].rows_left) == (len(old) - len(new), len(new))
        nulls = sum(lake.tables()[name].where(F.col(WAREHOUSE_KEYS[dim][0]).isNull()).count()
                    for dim in FACT_KEYS.get(name, {}))
        assert report[name].null_keys == nulls
    assert sum(r.removed for r in report.values()) > 0 < sum(r.restored for r in report.values())
    for name in DATASET_ORDER:
        assert lake.staged(name).count() == want.staged(name).count()
    assert lake.rejects().count() == want.rejects().count()

    commits = lake.last_sequence()
    again = withdraw_deliveries(lake, START, END).collect()
    assert all((r.removed, r.restored) == (0, 0) for r in again)
    assert lake.last_sequence() == commits


def test_restored_counts_follow_the_latest_delivery(loaded, scratch):
    lake = loaded.branch(f"{scratch}/lake", with_staging=True)
    seen = {}
    for r in loaded.staged("orders").select("order_id", "ingested_at", "src_file", "src_line").collect():
        if r.order_id is not None:
            seen.setdefault(r.order_id, []).append(tuple(r[1:]))
    restored = sum(START <= max(rows)[0] < END and any(not START <= at < END for at, *_ in rows)
                   for rows in seen.values())
    report = {r.table_name: r.restored for r in withdraw_deliveries(lake, START, END).collect()}
    assert report["fact_orders"] == restored and report["dim_date"] == 0
