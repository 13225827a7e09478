"""Distributed operators against brute-force Python computations on small built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F
from lakeledger.operators.graph import connected_components
from lakeledger.operators.keys import assign_surrogate_keys, running_total_before
from lakeledger.operators.latest import latest_per_key
from lakeledger.operators.quality import check_duplicates, check_row_rules, rejected_sample
from lakeledger.operators.sessions import sessions
from lakeledger.operators.sketches import heavy_hitters


def test_surrogate_keys_are_dense_positions(spark):
    keys = [f"K{random.Random(1).randint(0, 10**6) + i:08d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r.k: r.sk for r in assign_surrogate_keys(df, ["k"], "sk", start=40).collect()}
    assert got == {k: 41 + i for i, k in enumerate(sorted(keys))}


def test_running_total_before(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "v int, w long").repartition(5)
    got = {r.v: r.before for r in running_total_before(df, [F.desc("v")], "w", "before").collect()}
    weights = dict(rows)
    assert got == {v: sum(w for u, w in weights.items() if u > v) for v in weights}


def test_latest_per_key_follows_delivery_order(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A", "x", t, "f1", 1), ("A", "y", t, "f1", 2), ("A", None, t, "f0", 9),
            ("B", "z", t + dt.timedelta(hours=1), "f0", 1), ("B", "w", t, "f9", 9),
            (None, "n", t + dt.timedelta(days=9), "f", 1),
            ("A", "y", t, "f1", 2)]  # a repeated line
    df = spark.createDataFrame(rows, "k string, v string, ingested_at timestamp_ntz, "
                                     "src_file string, src_line long")
    got = {r.k: r.v for r in latest_per_key(df, "k").collect()}
    assert got == {"A": "y", "B": "z"}


def test_quality_checks(spark):
    rows = [("1", "a@x.com", -0.01), ("1", None, 0.0), (None, "b@x.com", None), ("2", "c", 5.0)]
    df = spark.createDataFrame(rows, "id string, email string, amount double")
    found = check_row_rules(df, "t", "id", ["id", "email", "absent"], {"amount": (0, None)})
    found = found.unionByName(check_duplicates(df, "t", "id"))
    counts = Counter((r.check_name, r.column_name) for r in found.collect())
    assert counts == {("missing_values", "email"): 1, ("missing_values", "id"): 1,
                      ("missing_values", "absent"): 4, ("value_range", "amount"): 1,
                      ("duplicates", "id"): 2}
    sample = rejected_sample(found).collect()
    assert [r.position for r in sample] == [1, 2, 3, 4, 5]
    assert {r.total_rejects for r in sample} == {9}


def _brute_sessions(events, gap):
    out = []
    by_user = defaultdict(list)
    for user, ts, page, kind in events:
        by_user[user].append((ts, page, kind))
    for user, items in by_user.items():
        items.sort(key=lambda x: x[0])
        current = None
        for ts, page, kind in items:
            if current is None or (ts - current["end"]).total_seconds() > gap:
                current = {"user": user, "start": ts, "end": ts, "n": 0, "pages": set(),
                           "buy": False}
                out.append(current)
            current["end"] = ts
            current["n"] += 1
            if page is not None:
                current["pages"].add(page)
            current["buy"] |= kind == "purchase"
    return {(s["user"], s["start"]): (s["end"], s["n"], len(s["pages"]), s["buy"]) for s in out}


def test_rows_without_issues_are_dropped_before_issues_are_spelled_out(spark, capsys):
    # made-up rows
    df = spark.createDataFrame([("a", 1.0), (None, -2.0), ("c", None)], "id string, amount double")
    found = check_row_rules(df, "t", "id", ["id"], {"amount": (0, None)})
    assert sorted((r.check_name, r.column_name) for r in found.collect()) == [
        ("missing_values", "id"), ("value_range", "amount")]
    found.explain()
    plan = capsys.readouterr().out
    assert "Filter" in plan[plan.index("Generate"):]


def test_sessions_match_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 3, 1, 23, 0)
    events = []
    for n in range(1500):
        user = "HOT" if n % 3 == 0 else f"U{rng.randint(1, 20)}"
        ts = base + dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 4000]) * rng.randint(0, 60))
        events.append((user, ts, rng.choice(["/", "/cart", None]),
                       rng.choice(["view", "purchase", "click"])))
    # exactly 30 minutes apart across midnight stays one session
    events += [("EDGE", dt.datetime(2024, 3, 1, 23, 45), "/", "view"),
               ("EDGE", dt.datetime(2024, 3, 2, 0, 15), "/", "view")]
    df = spark.createDataFrame(events, "user_id string, event_date timestamp_ntz, "
                                       "page_visited string, event_type string")
    got = {(r.user_id, r.session_start): (r.session_end, r.events, r.pages, r.has_purchase)
           for r in sessions(df).collect()}
    assert got == _brute_sessions(events, 1800)


def _brute_pairs(pairs, min_shared):
    baskets = defaultdict(set)
    for b, i in pairs:
        baskets[b].add(i)
    counts = Counter()
    for items in baskets.values():
        for a, c in itertools.combinations(sorted(items), 2):
            counts[(a, c)] += 1
    return {k: v for k, v in counts.items() if v >= min_shared}


def test_connected_components_match_union_find(spark):
    links = [("a", "e1"), ("b", "e1"), ("b", "p1"), ("c", "p1"), ("d", "p2"), ("e", "p3"),
             ("f", "p3"), ("g", "e9"), ("c", "e5"), ("h", "e5")]
    entities = list("abcdefghij")
    parent = {e: e for e in entities}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for e, v in links:
        by_value[v].append(e)
    for members in by_value.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for e in entities:
        groups[find(e)].append(e)
    want = {e: min(g) for g in groups.values() for e in g}
    got = connected_components(spark.createDataFrame([(e,) for e in entities], "id string"),
                               spark.createDataFrame(links, "id string, v string"), "id", "v")
    assert {r.id: r.component for r in got.collect()} == want


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(8)
    values = [f"/p{min(int(rng.expovariate(0.05)), 400)}" for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "page string").repartition(6)
    k = 50
    got = {r.value: r.estimate for r in heavy_hitters(df, "page", k).collect()}
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    for value, count in exact.items():
        if count > n / (k + 1):
            assert value in got
    for value, estimate in got.items():
        assert exact[value] - n / (k + 1) <= estimate <= exact[value]
