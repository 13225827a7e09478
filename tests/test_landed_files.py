"""Files read from folders, and layouts and repairs of stored tables.

All file contents are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.functions import clean_dates
from lakeledger.plans import layout
from lakeledger.plans.repair import repair_late_lookups
from lakeledger.schemas import WAREHOUSE_KEYS
from lakeledger.sources.exports import read_xml_export

FILES = {
    "a/customers.csv": 'registration_date,"email",customer_id,extra\r\n2024-03-01,x@example.com,C1,?\r\n'
                       '"2024-02-01",NA,C1,?\r\n',
    "payments.csv": "amount,payment_id,order_id,customer_id\n-5,P1,O1,C1\n\n\"1,000.50\",P2,,C2\n",
    "unknown.csv": "name,value\na,1\n",
    "orders.json": '[{"order_id": "O1", "customer_id": "C1", "order_date": "2024-05-05", '
                   '"total_amount": -3}, 5, {"order_id": "O2"}]',
    "more.json": '{"meta": {}, "orders": [{"order_id": "O3", "customer_id": "C2"}], "returns": [{}]}',
    "cut.json": '[{"order_id": "O9"}, {"ord',
    "blank.json": " \n",
    "b/c/events.XML": "<e><event><event_id>E1</event_id><event_date>2024-01-02</event_date></event></e>",
    "notes.txt": "not a delivery",
}


def test_only_real_times_are_parsed(spark):
    texts = ["2024-03-04 10:00:59", "2024-03-04 10:00:60", "03/04/2024 10:00:60",
             "2024-03-04T23:59:60Z"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_dates("t")).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 3, 4, 10, 0, 59), None, None, None]


def test_tasks_share_one_xml_file(spark, scratch):
    texts = [" plain ", "a\nb\r\nc", "<event>&amp;</event>", "é é", " ", None, "x" * 3000]
    rows = [(i, texts[i % len(texts)]) for i in range(700)]
    (spark.createDataFrame(rows, "n long, text string").coalesce(1).write.format("xml")
     .option("rootTag", "events").option("rowTag", "event").save(f"{scratch}/xml"))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_xml_export(spark, f"{scratch}/xml", "n long, text string").withColumn(
            "task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len({r.task for r in got}) > 5
    assert sorted((r.n, r.text) for r in got) == [
        (n, (text or "").strip() or None) for n, text in rows]


def test_either_key_skips_most_event_files(spark, tiny, scratch):
    fact = jobs.fact_events(spark, tiny)
    path, files = layout.write_events_by_day_and_customer(fact, scratch)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(fact).count() == fact.exceptAll(stored).count() == 0
    ranges = spark.read.parquet(files).collect()
    assert len(ranges) >= 16 and sum(r.rows for r in ranges) == fact.count()
    for key in ("date_sk", "customer_sk"):
        values = [r[0] for r in fact.select(key).where(f"{key} is not null").distinct().collect()]
        read = sum(r[f"min_{key}"] is not None and r[f"min_{key}"] <= v <= r[f"max_{key}"]
                   for v in values for r in ranges)
        assert read <= len(values) * len(ranges) / 2


def _named(tables, fact):
    """Each fact row with business keys instead of surrogate keys."""
    rows, key = tables[fact], WAREHOUSE_KEYS[fact][1]
    names = [key]
    for dim in ("dim_customer", "dim_product", "dim_payment", "dim_date"):
        sk, name = WAREHOUSE_KEYS[dim]
        if sk in rows.columns:
            rows = rows.join(tables[dim].select(sk, name), sk, "left")
            names.append(name)
    return {tuple(r) for r in rows.select(*names).collect()}
