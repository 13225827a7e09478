"""The star schema and reports at the smallest scale, against pandas brute force."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from lakeledger.plans import reports
from lakeledger.plans.lakehouse import Lakehouse

LOAD_TS = dt.datetime(2026, 3, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def lake(spark, tiny, tmp_path_factory):
    house = Lakehouse(spark, tiny, str(tmp_path_factory.mktemp("lake")))
    outcome = {r.table_name: (r.rows, r.status) for r in house.load_staging().collect()}
    assert all(status == "written" for _, status in outcome.values())
    house.build(load_ts=LOAD_TS)
    return house


def _pdf(df) -> pd.DataFrame:
    return df.toPandas()


def _latest(frame: pd.DataFrame, key: str) -> pd.DataFrame:
    frame = frame[frame[key].notna()].sort_values(["ingested_at", "src_file", "src_line"])
    return frame.groupby(key, as_index=False).tail(1).set_index(key)


def test_staging_keeps_every_raw_row(spark, lake, tiny):
    for name in ("customers", "products", "orders", "payments", "events"):
        raw = spark.read.parquet(f"{tiny}/raw_{name}.parquet").count()
        assert lake.staged(name).count() == raw


def test_dimensions_hold_latest_delivery(lake):
    stg = _pdf(lake.staged("customers"))
    want = _latest(stg, "customer_id")
    dim = _pdf(lake.table("dim_customer")).set_index("customer_id")
    assert set(dim.index) == set(want.index)
    for cid, row in want.iterrows():
        name = f"{row.first_name if row.first_name is not None else ''} " \
               f"{row.last_name if row.last_name is not None else ''}"
        got = dim.loc[cid]
        assert got.customer_name == name
        assert got.email == row.email and got.customer_segment == row.customer_segment
    assert dim.customer_sk.is_unique and (dim.customer_sk > 0).all()
    assert (dim.created_at == pd.Timestamp(LOAD_TS)).all()


def test_fact_orders_lookups(lake):
    stg = _pdf(lake.staged("orders"))
    latest = _latest(stg, "order_id")
    fact = _pdf(lake.table("fact_orders")).set_index("order_id")
    customers = _pdf(lake.table("dim_customer")).set_index("customer_id").customer_sk
    payments = _pdf(lake.table("dim_payment")).set_index("payment_id").payment_sk
    dates = _pdf(lake.table("dim_date")).set_index("date").date_sk
    assert set(fact.index) == set(latest.index)
    for oid, row in latest.iterrows():
        got = fact.loc[oid]
        want_c = customers.get(row.customer_id) if row.customer_id is not None else None
        assert (pd.isna(got.customer_sk) and want_c is None) or got.customer_sk == want_c
        want_p = payments.get(row.payment_id) if row.payment_id is not None else None
        assert (pd.isna(got.payment_sk) and want_p is None) or got.payment_sk == want_p
        day = None if pd.isna(row.order_date) else row.order_date.date()
        want_d = dates.get(day) if day is not None else None
        assert (pd.isna(got.date_sk) and want_d is None) or got.date_sk == want_d
        assert got.total_amount == row.total_amount


def test_dim_date_covers_all_order_dates(lake):
    stg = _pdf(lake.staged("orders"))
    want = {d.date() for d in stg.order_date.dropna()}
    got = _pdf(lake.table("dim_date"))
    assert set(got.date) == want
    assert got.date_sk.is_unique


def _mean2(values) -> Decimal | None:
    values = [Decimal(v) for v in values if v is not None and not pd.isna(v)]
    if not values:
        return None
    return (sum(values) / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_order_status_distribution(lake):
    fact = _pdf(lake.table("fact_orders"))
    got = {r.order_status: (r.order_count, r.total_amount, r.avg_amount)
           for r in reports.order_status_distribution(lake.table("fact_orders")).collect()}
    want = {}
    for status, group in fact.groupby(fact.order_status.fillna("<null>")):
        key = None if status == "<null>" else status
        amounts = [a for a in group.total_amount if a is not None]
        want[key] = (len(group), sum(amounts) if amounts else None, _mean2(amounts))
    assert got == want
    assert sum(v[0] for v in got.values()) == len(fact)


def test_customer_segments(lake):
    dim = _pdf(lake.table("dim_customer"))
    fact = _pdf(lake.table("fact_orders"))
    fact = fact[fact.customer_sk.notna()]
    per = {}
    for sk, g in fact.groupby("customer_sk"):
        amounts = [a for a in g.total_amount if a is not None]
        per[sk] = (len(g), sum(amounts) if amounts else None, g.date_sk.dropna().nunique())
    want = {}
    for seg, g in dim.groupby(dim.customer_segment.fillna("<null>")):
        orders, spent, days, ratios = [], [], [], []
        for sk in g.customer_sk:
            o, s, d = per.get(sk, (0, None, 0))
            orders.append(o)
            days.append(d)
            if s is not None:
                spent.append(s)
                ratios.append(s / o)
        want[None if seg == "<null>" else seg] = (len(g), _mean2(orders), _mean2(spent),
                                                   _mean2(days))
    got = {r.customer_segment: (r.customers_count, r.avg_orders, r.avg_spent, r.avg_active_days)
           for r in reports.customer_segments(lake.table("dim_customer"),
                                              lake.table("fact_orders")).collect()}
    assert got == want


def test_top_customers_and_rank(lake):
    tables = lake.tables()
    fact = _pdf(tables["fact_orders"])
    fact = fact[fact.customer_sk.notna()]
    totals = fact.groupby("customer_sk").total_amount.apply(lambda s: sum(s.dropna()))
    top = list(reports.top_customers(tables["fact_orders"], tables["dim_customer"]).collect())
    assert len(top) == min(10, len(totals))
    assert [r.total_purchase_amount for r in top] == sorted(totals, reverse=True)[:len(top)]
    buyers = list(reports.top_buyers_last_activity(
        tables["fact_orders"], tables["dim_customer"], tables["dim_date"]).collect())
    dated = fact[fact.date_sk.notna()].groupby("customer_sk").size().sort_values(ascending=False)
    for r in buyers:
        assert r.purchase_rank == 1 + int((dated > r.order_count).sum())


def _state(lake: Lakehouse) -> dict:
    out = {}
    for name, df in lake.tables().items():
        out[name] = sorted(map(tuple, df.toPandas().astype(str).values.tolist()))
    return out


def test_cohort_retention(lake):
    from lakeledger.plans.analytics import cohort_retention

    fact = _pdf(lake.table("fact_orders"))
    dates = _pdf(lake.table("dim_date")).set_index("date_sk").date
    fact = fact[fact.customer_sk.notna() & fact.date_sk.notna()]
    months = {(sk, dates[d].replace(day=1)) for sk, d in zip(fact.customer_sk, fact.date_sk)}
    first = {}
    for sk, m in months:
        first[sk] = min(first.get(sk, m), m)
    sizes = {}
    for m in first.values():
        sizes[m] = sizes.get(m, 0) + 1
    active = {}
    for sk, m in months:
        c = first[sk]
        key = (c, (m.year - c.year) * 12 + m.month - c.month)
        active[key] = active.get(key, 0) + 1
    want = {k: (sizes[k[0]], n, n / sizes[k[0]]) for k, n in active.items()}
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.active, r.retention)
           for r in cohort_retention(lake.tables()).collect()}
    assert got == want


def test_rfm_scores(lake):
    from lakeledger.plans.analytics import rfm_scores

    fact = _pdf(lake.table("fact_orders"))
    dates = _pdf(lake.table("dim_date")).set_index("date_sk").date
    dated = fact[fact.date_sk.notna()].copy()
    dated["date"] = [dates[d] for d in dated.date_sk]
    latest = dated.date.max()
    dated = dated[dated.customer_sk.notna()]
    ids = _pdf(lake.table("dim_customer")).set_index("customer_sk").customer_id
    per = {}
    for sk, g in dated.groupby("customer_sk"):
        per[ids[sk]] = ((latest - g.date.max()).days, len(g), sum(g.total_amount))
    n = len(per)

    def score(values, smaller_better):
        out = {}
        for cid, v in values.items():
            better = sum(1 for w in values.values() if (w < v if smaller_better else w > v))
            out[cid] = 6 - (1 + (5 * better) // n)
        return out

    r = score({c: v[0] for c, v in per.items()}, True)
    f = score({c: v[1] for c, v in per.items()}, False)
    m = score({c: v[2] for c, v in per.items()}, False)
    want = {c: (v[0], v[1], v[2], r[c], f[c], m[c]) for c, v in per.items()}
    got = {row.customer_id: (row.recency_days, row.frequency, row.monetary, row.r_score,
                             row.f_score, row.m_score)
           for row in rfm_scores(lake.tables()).collect()}
    assert got == want


def test_conversion_funnel_and_top_pages(lake):
    from lakeledger.plans.analytics import conversion_funnel, top_pages

    events = _latest(_pdf(lake.staged("events")), "event_id").reset_index()
    timed = events[events.event_date.notna()].copy()
    timed["day"] = [t.date() for t in timed.event_date]
    want = {}
    for day, g in timed.groupby("day"):
        users = {k: set(g[(g.event_type == k) & g.user_id.notna()].user_id)
                 for k in ("view", "add_to_cart", "purchase")}
        v, c, b = (len(users[k]) for k in ("view", "add_to_cart", "purchase"))
        want[day] = (v, c, b, (b / v) if v else None)
    got = {r.event_day: (r.viewers, r.carters, r.buyers, r.conversion)
           for r in conversion_funnel(lake.staged("events")).collect()}
    assert got == want

    pages = events[events.page_visited.notna()].copy()
    pages["page"] = [p.split("?", 1)[0] for p in pages.page_visited]
    counts = pages.groupby("page").size().sort_values(ascending=False)
    top = list(top_pages(lake.staged("events")).collect())
    assert [r.events for r in top] == list(counts.iloc[:len(top)])
    for r in top:
        g = pages[pages.page == r.page]
        assert r.viewers == g.user_id.dropna().nunique()
        assert abs(r.avg_duration - g.duration_seconds.astype(float).mean()) < 1e-9


def test_product_views_and_category_revenue(lake):
    from lakeledger.plans.analytics import category_monthly_revenue, product_views_to_orders

    tables = lake.tables()
    events = _latest(_pdf(lake.staged("events")), "event_id").reset_index()
    products = _pdf(tables["dim_product"])
    fact = _pdf(tables["fact_orders"])
    views = events[(events.event_type == "view") & events.page_visited.notna()].copy()
    views["pid"] = [p.split("?", 1)[0][len("/product/"):] if p.split("?", 1)[0].startswith(
        "/product/") else None for p in views.page_visited]
    want = {}
    for pid, sk in zip(products.product_id, products.product_sk):
        v = views[views.pid == pid]
        orders = int((fact.product_sk == sk).sum())
        want[pid] = (len(v), v.user_id.dropna().nunique(), orders,
                     (len(v) / orders) if orders else None)
    got = {r.product_id: (r.views, r.viewers, r.orders, r.views_per_order)
           for r in product_views_to_orders(lake.staged("events"), tables).collect()}
    assert got == want

    dates = _pdf(tables["dim_date"]).set_index("date_sk")
    category = products.set_index("product_sk").category
    dated = fact[fact.product_sk.notna() & fact.date_sk.notna()]
    expected = {}
    for row in dated.itertuples():
        d = dates.loc[row.date_sk]
        key = (int(d.year), int(d.month), category[row.product_sk])
        o, u, r = expected.get(key, (0, 0, Decimal("0")))
        expected[key] = (o + 1, u + (0 if pd.isna(row.quantity) else int(row.quantity)),
                         r + row.total_amount)
    got = {(r.year, r.month, r.category): (r.orders, r.units, r.revenue)
           for r in category_monthly_revenue(tables).collect()}
    assert got == expected


def test_customer_identity_resolution(lake):
    import re

    from lakeledger.plans.analytics import customer_identity_resolution

    dim = _pdf(lake.table("dim_customer"))
    pattern = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
    parent = {c: c for c in dim.customer_id}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in zip(dim.customer_id, dim.email, dim.phone):
        values = []
        if email is not None and pattern.fullmatch(email.strip()):
            values.append("e:" + email.strip().lower())
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 7:
            values.append("p:" + digits)
        for v in values:
            if v in owners:
                a, b = find(owners[v]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                owners[v] = cid
    groups = {}
    for c in dim.customer_id:
        groups.setdefault(find(c), []).append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.customer_id: (r.identity_id, r.identity_size)
           for r in customer_identity_resolution(lake.table("dim_customer")).collect()}
    assert got == want
