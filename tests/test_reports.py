"""Reports over a handful of made-up rows whose results are worked out by hand."""

from __future__ import annotations

import pytest

from lakeledger.plans import reports


@pytest.fixture(scope="module")
def orders(spark):
    rows = [("O1", 1, 1, 1, 1, 2, "5.00", "10.00"), ("O2", 1, 2, 2, 2, 3, "1.00", "20.00"),
            ("O3", 2, 1, 1, 3, 1, "6.00", "5.01"), ("O4", None, None, 3, None, 9, "1.00", "7.00"),
            ("O5", 2, 3, None, 1, 3, None, None)]
    return spark.createDataFrame(rows, "order_id string, customer_sk long, product_sk long, "
                                 "date_sk long, payment_sk long, quantity int, u string, t string"
                                 ).selectExpr("*", "cast(u as decimal(10,2)) as unit_price",
                                              "cast(t as decimal(10,2)) as total_amount")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [(1, "A", "x", "2.00"), (2, "B", "x", "9.00"), (3, "C", None, None)],
        "product_sk long, product_name string, category string, c string").selectExpr(
        "*", "cast(c as decimal(10,2)) as cost")


def values(df, *columns):
    return [tuple(None if v is None else v if isinstance(v, str) else float(v) for v in row)
            for row in df.select(*columns).collect()]


def test_monthly_revenue_is_newest_first(spark, orders):
    days = spark.createDataFrame([(1, 2024, 1, "January"), (2, 2024, 1, "January"),
                                  (3, 2024, 2, "February")],
                                 "date_sk long, year int, month int, month_name string")
    assert values(reports.monthly_revenue(orders, days), "month", "order_count", "revenue",
                  "avg_order_value", "unique_customers") == [(2, 1, 7, 7, 0), (1, 3, 35.01, 11.67, 2)]


def test_popular_products_break_ties_by_key(orders, products):
    got = reports.popular_products(orders, products)
    assert values(got, "product_name", "total_quantity_sold", "total_revenue", "avg_unit_price") == [
        ("A", 3, 15.01, 5.5), ("B", 3, 20, 1), ("C", 3, None, None)]


def test_payment_methods_include_null(spark, orders):
    payments = spark.createDataFrame([(1, "Card"), (2, None), (3, "Card")],
                                     "payment_sk long, payment_method string")
    assert values(reports.payment_method_analysis(orders, payments), "payment_method",
                  "payment_count", "total_revenue", "unique_customers") == [
        (None, 1, 20, 1), ("Card", 3, 15.01, 2)]


def test_product_margin_needs_a_cost_and_keeps_losses(orders, products):
    assert values(reports.product_margin(orders, products), "product_name", "total_margin") == [
        ("A", 9.01), ("B", -7)]


def test_event_behavior_counts_users_and_days(spark):
    events = spark.createDataFrame(
        [("view", 1, 1, 10), ("view", 1, 2, 20), ("view", None, None, 30), ("click", 2, 1, 5)],
        "event_type string, customer_sk long, date_sk long, duration_seconds int")
    assert values(reports.event_behavior(events), "event_type", "event_count", "unique_users",
                  "avg_duration_seconds", "active_days") == [
        ("view", 3, 1, 20, 2), ("click", 1, 1, 5, 1)]
