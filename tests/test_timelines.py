"""As-of joins, restatement, recommendations, profiles and traces against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.operators.asof import first_after, last_before
from lakeledger.plans import timelines

LANDING = ["ingested_at", "src_file", "src_line"]


def _order(row):
    return tuple(row[c] for c in LANDING)


def _latest(rows, key):
    out = {}
    for row in sorted(rows, key=_order):
        if row[key] is not None:
            out[row[key]] = row
    return out


@pytest.fixture(scope="module")
def orders(spark, tiny):
    return jobs.stage_orders(spark, tiny).collect()


def test_last_event_before_each_row(spark):
    pick = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    events = [(pick.choice("abc"), start + dt.timedelta(hours=pick.randrange(400)), i)
              for i in range(60)]
    rows = [(i, pick.choice(["a", "b", "c", "d", None]), start + dt.timedelta(
        hours=pick.randrange(400))) for i in range(150)] + [(999, "a", None)]
    got = last_before(spark.createDataFrame(rows, "id int, k string, t timestamp_ntz"),
                      spark.createDataFrame(events, "k string, at timestamp_ntz, n int"),
                      "k", "t", "at", "e")
    assert got.columns == ["id", "k", "t", "e"]
    for r in got.collect():
        earlier = [(at, n) for k, at, n in events if k == r.k and r.t is not None and at <= r.t]
        assert (tuple(r.e) if r.e else None) == max(earlier, default=None)
    assert got.count() == len(rows)


def test_orders_are_credited_to_the_last_session(spark, tiny, orders):
    starts, first = defaultdict(list), {}
    for s in jobs.sessionize_events(spark, tiny).collect():
        starts[s.user_id].append(s.session_start)
    for e in _latest(jobs.stage_events(spark, tiny).collect(), "event_id").values():
        if e.user_id and e.event_date:
            key = e.user_id, e.event_date
            first[key] = min(first.get(key, (e.event_id, e.page_visited)),
                             (e.event_id, e.page_visited), key=lambda x: x[0])
    got = {r.order_id: r for r in jobs.attribute_orders_to_sessions(spark, tiny).collect()}
    latest = _latest(orders, "order_id")
    assert set(got) == set(latest)
    credited = 0
    for order_id, row in latest.items():
        r, start = got[order_id], max((s for s in starts[row.customer_id] if row.order_date
                                       and s <= row.order_date), default=None)
        assert (r.total_amount, r.session_start) == (row.total_amount, start)
        if start is None:
            assert r.entry_page is None and r.minutes_since is None
            continue
        credited += 1
        page = first[row.customer_id, start][1]
        assert r.entry_page == (page and page.split("?")[0])
        assert r.minutes_since == (row.order_date - start) // dt.timedelta(minutes=1)
    assert credited > 20


def test_segments_when_ordering_and_today(spark, tiny, orders):
    versions = defaultdict(list)
    for v in jobs.customer_history(spark, tiny).orderBy("version").collect():
        versions[v.customer_id].append((v.valid_from, v.customer_segment))
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for o in _latest(orders, "order_id").values():
        known = versions.get(o.customer_id)
        if o.order_date is None or not known:
            continue
        then = [s for at, s in known if at <= o.order_date]
        month = o.order_date.date().replace(day=1)
        for segment, i in ((then[-1] if then else known[0][1], 0), (known[-1][1], 2)):
            want[month, segment][i] += 1
            want[month, segment][i + 1] += o.total_amount
    got = {(r.month, r.customer_segment): list(r[2:])
           for r in jobs.segment_revenue_as_ordered(spark, tiny).collect()}
    assert got == dict(want)


def _restated(rows):
    closes, want = {}, {}
    for o in rows:
        if o["order_date"]:
            month = o["order_date"].date().replace(day=1)
            closes[month] = dt.datetime.combine(
                (month + dt.timedelta(days=32)).replace(day=1), dt.time())
    now = _latest(rows, "order_id")
    for month, close in closes.items():
        before = _latest([o for o in rows if o["ingested_at"] < close], "order_id")
        shown = [[o for o in state.values() if o["order_date"]
                  and o["order_date"].date().replace(day=1) == month] for state in (before, now)]
        if shown[0] or shown[1]:
            old, new = (sum((o["total_amount"] for o in s), Decimal(0)) for s in shown)
            late = sum(o["order_id"] not in before for o in shown[1])
            want[month] = (len(shown[0]), old, len(shown[1]), new, late, new - old)
    return want


def test_revenue_is_restated_like_replaying_every_month(spark, tiny, orders):
    got = {r.month: tuple(r[1:]) for r in jobs.revenue_restatement(spark, tiny).collect()}
    assert got == _restated(orders)


def test_an_order_that_moves_between_months_is_restated(spark):
    def at(month, day=5, hour=0):
        return dt.datetime(2024, month, day, hour)
    rows = [("o", at(1), 10, at(1), "f", 1), ("o", at(2), 20, at(3), "f", 1),
            ("o", at(1), 30, at(3), "g", 1), ("o", at(1), 40, at(6), "f", 1),
            ("p", at(4), 5, at(2), "f", 2), ("p", None, 6, at(5), "f", 2),
            ("q", at(1, 31), 7, at(2, 1), "f", 3), ("q", at(1, 31), 7, at(2, 1), "f", 3),
            (None, at(1), 9, at(1), "f", 4)]
    names = ["order_id", "order_date", "total_amount", *LANDING]
    frame = spark.createDataFrame([(*r[:2], Decimal(r[2]), *r[3:]) for r in rows], (
        "order_id string, order_date timestamp_ntz, total_amount decimal(10,2), "
        "ingested_at timestamp_ntz, src_file string, src_line long"))
    got = {r.month: tuple(r[1:]) for r in timelines.revenue_restatement(frame).collect()}
    assert got == _restated([dict(zip(names, (*r[:2], Decimal(r[2]), *r[3:]))) for r in rows])


def test_recommendations_equal_a_plain_count(spark, tiny, orders):
    customers = {r.customer_id for r in jobs.dim_customer(spark, tiny).collect()}
    products = {r.product_id for r in jobs.dim_product(spark, tiny).collect()}
    bought = defaultdict(set)
    for o in _latest(orders, "order_id").values():
        if o.customer_id in customers and o.product_id in products:
            bought[o.customer_id].add(o.product_id)
    shared = Counter((a, b) for items in bought.values() for a in items for b in items if a != b)
    want = set()
    for customer, items in bought.items():
        score = Counter()
        for (a, b), n in shared.items():
            if n >= 2 and a in items and b not in items:
                score[b] += n
        ranked = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:5]
        want |= {(customer, i, p, n) for i, (p, n) in enumerate(ranked, 1)}
    assert {tuple(r) for r in jobs.recommend_products(spark, tiny).collect()} == want and want


def test_customer_features_do_not_read_page_addresses(spark, tiny):
    plan = jobs.customer_features(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "event_type" in plan and "page_visited" not in plan


def test_customers_are_counted_once_per_period(spark, tiny, orders):
    customers = {r.customer_id for r in jobs.dim_customer(spark, tiny).collect()}
    want = defaultdict(set)
    for o in _latest(orders, "order_id").values():
        if o.order_date and o.customer_id in customers:
            day = o.order_date.date()
            for period, start in (("day", day), ("month", day.replace(day=1)),
                                  ("year", day.replace(month=1, day=1))):
                want[period, start].add(o.customer_id)
    got = {(r.period, r.start): r.customers for r in jobs.customers_by_period(spark, tiny).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def _profile(values, is_text):
    known = Counter(v for v in values if v is not None)
    return (len(values), values.count(None),
            sum(bool(re.fullmatch(r"\s*", v)) for v in known.elements()) if is_text else 0, len(known),
            max(map(len, known), default=None) if is_text else None, max(known.values(), default=0))


def test_every_delivered_row_is_accounted_for(spark, tiny):
    got = {(r.dataset, r.src_file): tuple(r[2:]) for r in jobs.trace_deliveries(spark, tiny).collect()}
    files = 0
    for dataset, key in (("customers", "customer_id"), ("orders", "order_id"), ("events", "event_id")):
        rows = spark.read.parquet(f"{tiny}/raw_{dataset}.parquet").select(key, *LANDING).collect()
        shown = {_order(r) for r in _latest(rows, key).values()}
        want, seen = defaultdict(Counter), set()
        for r in rows:
            kind = ("repeated" if _order(r) in seen else "no_key" if r[key] is None
                    else "in_warehouse" if _order(r) in shown else "superseded")
            seen.add(_order(r))
            want[r.src_file].update(["delivered", kind])
        for file, n in want.items():
            assert got[dataset, file] == tuple(n[c] for c in (
                "delivered", "repeated", "no_key", "superseded", "in_warehouse"))
        files += len(want)
    assert files > 10 and all(r[0] == sum(r[1:]) for r in got.values())


def test_next_event_after_each_row(spark):
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    events = [(pick.choice("abc"), start + dt.timedelta(hours=pick.randrange(400)), i)
              for i in range(60)]
    rows = [(i, pick.choice(["a", "b", "c", "d", None]), start + dt.timedelta(
        hours=pick.randrange(400))) for i in range(150)] + [(999, "a", None)]
    rows += [(1000 + i, k, at) for k, at, i in events]      # at the very time of an event
    got = first_after(spark.createDataFrame(rows, "id int, k string, t timestamp_ntz"),
                      spark.createDataFrame(events, "k string, at timestamp_ntz, n int"),
                      "k", "t", "at", "e").collect()
    assert len(got) == len(rows)
    for r in got:
        later = [(at, n) for k, at, n in events if k == r.k and r.t is not None and at > r.t]
        assert (tuple(r.e) if r.e else None) == min(later, default=None)


def test_abandoned_carts_equal_a_plain_search(spark, tiny, orders):
    emails = {r.customer_id: r.email for r in jobs.dim_customer(spark, tiny).collect()}
    valid = {r.email for r in jobs.stage_customers(spark, tiny).collect() if r.email_valid}
    products = {r.product_id for r in jobs.dim_product(spark, tiny).collect()}
    bought_at, timeline = defaultdict(list), defaultdict(list)
    for o in _latest(orders, "order_id").values():
        if o.order_date:
            bought_at[o.customer_id].append(o.order_date)
    for e in _latest(jobs.stage_events(spark, tiny).collect(), "event_id").values():
        if e.user_id and e.event_date:
            timeline[e.user_id].append(e)
    want = {}
    for user, events in timeline.items():
        visits = []
        for e in sorted(events, key=lambda e: e.event_date):
            if not visits or e.event_date - visits[-1][-1].event_date > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(e)
        for visit in visits:
            kinds = {e.event_type for e in visit}
            if user not in emails or "add_to_cart" not in kinds or "purchase" in kinds:
                continue
            pages = {(e.page_visited or "").split("?")[0] for e in visit if e.event_type == "add_to_cart"}
            after = [at for at in bought_at[user] if at > visit[-1].event_date]
            want[user, visit[0].event_date] = (
                emails[user] if emails[user] in valid else None,
                sorted(p for p in products if f"/product/{p}" in pages), min(after, default=None))
    got = {tuple(r[:2]): tuple(r[2:]) for r in jobs.abandoned_carts(spark, tiny).collect()}
    assert got == want and any(row[1] and row[2] for row in want.values())
