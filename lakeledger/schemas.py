"""Declared schemas of the raw deliveries, the staging tables and the star schema.

Every table is a flat Spark ``StructType``. Raw deliveries carry their source
fields as text (except ``quantity`` and ``cost``) plus three landing columns
that identify the delivered line: ``src_file``, ``src_line`` and ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
WIDE_DECIMAL = DecimalType(38, 10)

LANDING_FIELDS = [
    StructField("src_file", StringType()),
    StructField("src_line", LongType()),
    StructField("ingested_at", TimestampNTZType()),
]
LANDING_COLUMNS = [f.name for f in LANDING_FIELDS]
# Delivery order of raw rows: a later row of a key supersedes an earlier one.
DELIVERY_ORDER = ["ingested_at", "src_file", "src_line"]


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


RAW_SCHEMAS: dict[str, StructType] = {
    "customers": StructType(
        _text("customer_id", "first_name", "last_name", "email", "phone",
              "registration_date", "customer_segment") + LANDING_FIELDS),
    "products": StructType(
        _text("product_id", "product_name", "category", "subcategory", "price")
        + [StructField("cost", DoubleType())] + LANDING_FIELDS),
    "orders": StructType(
        _text("order_id", "customer_id", "product_id")
        + [StructField("quantity", DoubleType())]
        + _text("unit_price", "total_amount", "order_date", "order_status", "payment_id")
        + LANDING_FIELDS),
    "payments": StructType(
        _text("payment_id", "order_id", "payment_method", "amount", "payment_date", "status")
        + LANDING_FIELDS),
    "events": StructType(
        _text("event_id", "user_id", "event_date", "event_type", "event_category",
              "page_visited", "duration_seconds", "device_type", "browser")
        + LANDING_FIELDS),
}

# Raw table name of each dataset in a data folder.
RAW_TABLES = {name: f"raw_{name}" for name in RAW_SCHEMAS}

# Business key of each dataset.
BUSINESS_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "payments": "payment_id",
    "events": "event_id",
}

STAGING_SCHEMAS: dict[str, StructType] = {
    "customers": StructType(
        _text("customer_id", "first_name", "last_name", "email", "phone")
        + [StructField("registration_date", TimestampNTZType())]
        + _text("customer_segment")
        + [StructField("email_valid", BooleanType())] + LANDING_FIELDS),
    "products": StructType(
        _text("product_id", "product_name", "category", "subcategory")
        + [StructField("price", MONEY), StructField("cost", MONEY)] + LANDING_FIELDS),
    "orders": StructType(
        _text("order_id", "customer_id", "product_id")
        + [StructField("quantity", IntegerType()),
           StructField("unit_price", MONEY),
           StructField("total_amount", MONEY),
           StructField("order_date", TimestampNTZType())]
        + _text("order_status", "payment_id") + LANDING_FIELDS),
    "payments": StructType(
        _text("payment_id", "order_id", "payment_method")
        + [StructField("amount", MONEY), StructField("payment_date", TimestampNTZType())]
        + _text("status") + LANDING_FIELDS),
    "events": StructType(
        _text("event_id", "user_id")
        + [StructField("event_date", TimestampNTZType())]
        + _text("event_type", "event_category", "page_visited")
        + [StructField("duration_seconds", IntegerType())]
        + _text("device_type", "browser") + LANDING_FIELDS),
}

STAGING_TABLES = {name: f"stg_{name}" for name in STAGING_SCHEMAS}

_AUDIT = [StructField("created_at", TimestampNTZType()),
          StructField("updated_at", TimestampNTZType())]

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_customer": StructType(
        [StructField("customer_sk", LongType())]
        + _text("customer_id", "customer_name", "email", "phone")
        + [StructField("registration_date", DateType())]
        + _text("customer_segment") + _AUDIT),
    "dim_product": StructType(
        [StructField("product_sk", LongType())]
        + _text("product_id", "product_name", "category", "subcategory")
        + [StructField("price", MONEY), StructField("cost", MONEY)] + _AUDIT),
    "dim_date": StructType([
        StructField("date_sk", LongType()),
        StructField("date", DateType()),
        StructField("year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("week", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", BooleanType()),
        StructField("is_holiday", BooleanType()),
    ]),
    "dim_payment": StructType(
        [StructField("payment_sk", LongType())]
        + _text("payment_id", "payment_method", "payment_status", "payment_type")
        + [StructField("created_at", TimestampNTZType())]),
    "fact_orders": StructType([
        StructField("order_sk", LongType()),
        StructField("order_id", StringType()),
        StructField("customer_sk", LongType()),
        StructField("product_sk", LongType()),
        StructField("date_sk", LongType()),
        StructField("payment_sk", LongType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("total_amount", MONEY),
        StructField("order_status", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]),
    "fact_events": StructType([
        StructField("event_sk", LongType()),
        StructField("event_id", StringType()),
        StructField("customer_sk", LongType()),
        StructField("date_sk", LongType()),
    ] + _text("event_type", "event_category", "page_visited")
        + [StructField("duration_seconds", IntegerType())]
        + _text("device_type", "browser")
        + [StructField("created_at", TimestampNTZType())]),
}

DIMENSIONS = ["dim_customer", "dim_product", "dim_date", "dim_payment"]
FACTS = ["fact_orders", "fact_events"]

# Declared maximum lengths (in code points) of warehouse text columns.
COLUMN_LIMITS = {
    "customer_id": 50, "product_id": 50, "payment_id": 50, "order_id": 50, "event_id": 50,
    "customer_name": 200, "product_name": 200, "page_visited": 200,
    "email": 100, "category": 100, "subcategory": 100,
    "phone": 20,
    "customer_segment": 50, "payment_method": 50, "event_type": 50, "event_category": 50,
    "payment_status": 30, "order_status": 30, "device_type": 30, "browser": 30,
}

# Surrogate and business key of each warehouse table.
WAREHOUSE_KEYS = {
    "dim_customer": ("customer_sk", "customer_id"),
    "dim_product": ("product_sk", "product_id"),
    "dim_date": ("date_sk", "date"),
    "dim_payment": ("payment_sk", "payment_id"),
    "fact_orders": ("order_sk", "order_id"),
    "fact_events": ("event_sk", "event_id"),
}
