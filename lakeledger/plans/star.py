"""Star-schema models: four dimensions and two facts built from staged data.

Every builder is a function from DataFrames to a DataFrame. Dimensions and
facts keep one row per business key, its latest delivery; surrogate keys are
numbered by the job that writes the table (unique, positive, not dense), so
building a table is one pass over its input. Facts are range-partitioned
and sorted on ``(date_sk, customer_sk)`` as they are written, so each file
covers a narrow date range. Fact lookups are left joins, so a
missing dimension row keeps the fact with a NULL key. Lookups into the large
customer, product and payment dimensions shuffle on the business key, where
adaptive execution splits a hot key; the date dimension has one row per
calendar day and is broadcast only after its row count is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_columns, concat_name
from ..operators.joins import broadcast_if_small
from ..operators.keys import assign_surrogate_keys, unique_keys
from ..operators.latest import latest_per_key
from ..schemas import DELIVERY_ORDER, WAREHOUSE_SCHEMAS

def _load_time(load_ts: dt.datetime):
    return F.lit(load_ts).cast("timestamp_ntz")


def shape(df: DataFrame, table: str, *extra: str) -> DataFrame:
    """Select a warehouse table's declared columns, in order and type (plus ``extra``)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in WAREHOUSE_SCHEMAS[table].fields], *extra)


def customer_rows(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension attributes of each staged row (before keys are chosen)."""
    return stg_customers.select(
        "customer_id",
        concat_name("first_name", "last_name").alias("customer_name"),
        "email", "phone",
        F.to_date("registration_date").alias("registration_date"),
        "customer_segment", *DELIVERY_ORDER)


def product_rows(stg_products: DataFrame) -> DataFrame:
    return stg_products.select("product_id", "product_name", "category", "subcategory",
                               "price", "cost", *DELIVERY_ORDER)


def payment_rows(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.select("payment_id", "payment_method",
                               F.col("status").alias("payment_status"),
                               F.lit(None).cast("string").alias("payment_type"),
                               *DELIVERY_ORDER)


def order_dates(stg_orders: DataFrame) -> DataFrame:
    """Distinct calendar dates of all staged orders, superseded rows included."""
    return (stg_orders.select(F.to_date("order_date").alias("date"))
            .where(F.col("date").isNotNull()).distinct())


def build_dim_customer(stg_customers: DataFrame, load_ts: dt.datetime) -> DataFrame:
    latest = latest_per_key(customer_rows(stg_customers), "customer_id")
    dim = latest.withColumns({"created_at": _load_time(load_ts),
                              "updated_at": _load_time(load_ts)})
    return shape(unique_keys(dim, ["customer_id"], "customer_sk"), "dim_customer")


def build_dim_product(stg_products: DataFrame, load_ts: dt.datetime) -> DataFrame:
    latest = latest_per_key(product_rows(stg_products), "product_id")
    dim = latest.withColumns({"created_at": _load_time(load_ts),
                              "updated_at": _load_time(load_ts)})
    laid_out = dim.repartitionByRange("category", "product_id")
    return shape(unique_keys(laid_out, ["category", "product_id"], "product_sk"), "dim_product")


def date_attributes(dates: DataFrame) -> DataFrame:
    """Calendar attributes of a one-column ``date`` frame."""
    return dates.withColumns(calendar_columns("date"))


def build_dim_date(stg_orders: DataFrame) -> DataFrame:
    keyed = assign_surrogate_keys(order_dates(stg_orders), ["date"], "date_sk")
    return shape(date_attributes(keyed), "dim_date")


def build_dim_payment(stg_payments: DataFrame, load_ts: dt.datetime) -> DataFrame:
    latest = latest_per_key(payment_rows(stg_payments), "payment_id")
    dim = latest.withColumn("created_at", _load_time(load_ts))
    return shape(unique_keys(dim, ["payment_id"], "payment_sk"), "dim_payment")


def lookup(fact: DataFrame, dim: DataFrame, business_key: str, sk: str,
           fact_key: str | None = None) -> DataFrame:
    """Swap a business key for the dimension's surrogate key, keeping misses (NULL)."""
    fact_key = fact_key or business_key
    keys = dim.select(F.col(business_key).alias("_lk_key"), F.col(sk))
    return (fact.join(keys, fact[fact_key] == keys["_lk_key"], "left").drop("_lk_key"))


def lookup_date(fact: DataFrame, dim_date: DataFrame, ts_column: str) -> DataFrame:
    """Match a timestamp to the date dimension row of its calendar day."""
    days = broadcast_if_small(dim_date.select(F.col("date").alias("_lk_date"), "date_sk"))
    return (fact.withColumn("_lk_day", F.to_date(ts_column))
            .join(days, F.col("_lk_day") == F.col("_lk_date"), "left")
            .drop("_lk_day", "_lk_date"))


def clustered_keys(fact: DataFrame, key: str, sk: str) -> DataFrame:
    """Cluster a fact on ``(date_sk, customer_sk)`` and number its rows while writing."""
    ranged = fact.repartitionByRange("date_sk", "customer_sk")
    return unique_keys(ranged, ["date_sk", "customer_sk", key], sk)


def build_fact_orders(stg_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_date: DataFrame, dim_payment: DataFrame,
                      load_ts: dt.datetime) -> DataFrame:
    latest = latest_per_key(stg_orders.select(
        "order_id", "customer_id", "product_id", "payment_id", "quantity", "unit_price",
        "total_amount", "order_date", "order_status", *DELIVERY_ORDER), "order_id")
    fact = lookup(latest, dim_customer, "customer_id", "customer_sk")
    fact = lookup(fact, dim_product, "product_id", "product_sk")
    fact = lookup(fact, dim_payment, "payment_id", "payment_sk")
    fact = lookup_date(fact, dim_date, "order_date")
    fact = fact.withColumn("created_at", _load_time(load_ts))
    return shape(clustered_keys(fact, "order_id", "order_sk"), "fact_orders")


def build_fact_events(stg_events: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                      load_ts: dt.datetime) -> DataFrame:
    latest = latest_per_key(stg_events.select(
        "event_id", "user_id", "event_date", "event_type", "event_category", "page_visited",
        "duration_seconds", "device_type", "browser", *DELIVERY_ORDER), "event_id")
    fact = lookup(latest, dim_customer, "customer_id", "customer_sk", fact_key="user_id")
    fact = lookup_date(fact, dim_date, "event_date")
    fact = fact.withColumn("created_at", _load_time(load_ts))
    return shape(clustered_keys(fact, "event_id", "event_sk"), "fact_events")
