"""Streaming jobs over delivery files written by the test, including a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from lakeledger.schemas import RAW_SCHEMAS
from lakeledger.streaming import feeds

T0 = dt.datetime(2024, 3, 1, 2, 15)


def _order(oid, status, total, day, line, date="2024-02-29 10:30:00"):
    # made-up order deliveries
    return (oid, "CUST1", "PROD1", 1.0, "1.00", total, date, status, "PAY1",
            f"orders/dt={day}.json", line, T0 + dt.timedelta(days=day))


def _deliver(spark, feed, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["orders"]).coalesce(1).write.parquet(
        os.path.join(feed, name))


def test_orders_state_and_revenue_with_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "state")
    _deliver(spark, feed, "d0", [_order("O1", "Pending", "10.00", 0, 1),
                                 _order("O2", "Pending", "$5.00", 0, 2),
                                 _order("O2", "Pending", "$5.00", 0, 2)])      # repeated line
    first = {r.order_id: r.order_status
             for r in feeds.orders_current_state(spark, f"{feed}/*", root).collect()}
    assert first == {"O1": "Pending", "O2": "Pending"}
    _deliver(spark, feed, "d1", [_order("O1", "Shipped", "12.00", 2, 1,
                                        date="2024-02-29 11:05:00"),      # moved an hour
                                 _order("O3", None, "7.50", 2, 2)])
    _deliver(spark, feed, "d2", [_order("O1", "Pending", "10.00", 0, 1)])  # an old line again
    state = {r.order_id: (r.order_status, r.total_amount)
             for r in feeds.orders_current_state(spark, f"{feed}/*", root).collect()}
    assert state == {"O1": ("Shipped", Decimal("12.00")), "O2": ("Pending", Decimal("5.00")),
                     "O3": (None, Decimal("7.50"))}
    hours = {r.hour_start.hour: (r.orders, r.revenue)
             for r in feeds.revenue_by_hour(spark, f"{feed}/*", root).collect()}
    assert hours == {10: (2, Decimal("12.50")), 11: (1, Decimal("12.00"))}


def test_a_compaction_cut_off_part_way_is_done_again(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    _deliver(spark, feed, "d0", [_order("O1", "Pending", "10.00", 0, 1)])
    feeds.stream_latest_deliveries(spark, f"{feed}/*", "orders", root)
    os.makedirs(f"{root}/base/upto=0/_temporary/0")     # what a stopped write leaves
    state = feeds.orders_current_state(spark, f"{feed}/*", root).collect()
    assert [r.order_id for r in state] == ["O1"]


def _event(eid, kind, when, landed_day, line):
    # made-up clickstream deliveries
    return (eid, "CUST1", when, kind, "product", "/", "5", "mobile", "chrome",
            f"events/{landed_day}.xml", line, T0 + dt.timedelta(days=landed_day))


def test_event_counts_count_late_and_repeated_rows_once(spark, scratch):
    feed = os.path.join(scratch, "events")
    rows = [[_event("E1", "view", "2024-03-01 10:10:00", 0, 1),
             _event("E2", "view", "2024-03-01 10:50:00", 0, 2)],
            [_event("E3", "view", "2024-04-20 09:00:00", 50, 1),
             _event("E1", "view", "2024-03-01 10:10:00", 50, 2)],      # resent
            [_event("E4", "view", "2024-03-25 10:20:00", 55, 1),      # 30 days late
             _event("E5", "click", "not a date", 55, 2)]]
    for n, batch in enumerate(rows):
        spark.createDataFrame(batch, RAW_SCHEMAS["events"]).coalesce(1).write.parquet(
            os.path.join(feed, f"d{n}"))
    got = {(r.window_start, r.event_type): r.events
           for r in feeds.event_counts(spark, f"{feed}/*", os.path.join(scratch, "c")).collect()}
    assert got == {(dt.datetime(2024, 3, 1, 10), "view"): 2,
                   (dt.datetime(2024, 4, 20, 9), "view"): 1,
                   (dt.datetime(2024, 3, 25, 10), "view"): 1}


def test_every_delivered_row_counts_once_across_a_stop(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    for day in range(6):
        _deliver(spark, feed, f"d{day}", [
            _order("O1", f"day {day}", "10.00", day, 1), _order("O1", f"day {day}", "10.00", day, 1),
            _order(f"N{day}", "Pending", "$5.00", day, 2), _order(None, "Pending", "1", day, 3)])
    part = feeds.orders_with_deliveries(spark, f"{feed}/*", root, stop_after=2).collect()
    assert 4 <= sum(r.rows_seen for r in part) <= 18
    # A copy without the last commit is what a stop at the end of a micro-batch leaves:
    # its rows are written, but the stream does not know it.
    last = max(int(n) for n in os.listdir(f"{root}/_checkpoint/commits") if n.isdigit())
    stopped = os.path.join(scratch, "stopped")
    shutil.copytree(root, stopped, ignore=lambda folder, names: [
        n for n in names if folder.endswith("/commits") and n in (f"{last}", f".{last}.crc")])
    state = {r.order_id: (r.order_status, r.rows_seen)
             for r in feeds.orders_with_deliveries(spark, f"{feed}/*", stopped).collect()}
    assert state == {"O1": ("day 5", 12)} | {f"N{day}": ("Pending", 1) for day in range(6)}
