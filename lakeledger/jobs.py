"""Runnable jobs: each takes ``(spark, source_folder)`` and returns a DataFrame.

``source_folder`` holds the raw delivery tables (``raw_customers.parquet`` and
so on). Jobs that work over the warehouse use the folder's
:class:`~lakeledger.plans.lakehouse.Lakehouse` in the application's shared
work area: the first such job stages the deliveries and builds the
warehouse, later jobs read the published tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import clean_currency, clean_dates, coerce_numeric, python_float_text
from .functions import row_hash as row_hash_of
from .functions import validate_email as email_flag
from .operators.joins import broadcast_if_small
from .operators.quality import rejected_sample as sample_of_rejects
from .operators.quality import summarize_rejects
from .plans import (
    analytics,
    checks,
    deliveries,
    layout,
    models,
    pipeline,
    repair,
    reports,
    timelines,
    withdrawal,
)
from .plans.incremental import IncrementalLoader
from .plans.lakehouse import Lakehouse
from .plans.staging import SPECS, stage_frame
from .session import data_file, durable_path, fresh_work_path
from .sources import landing
from .sources import raw as raw_sources
from .sources.raw import read_raw


log = logging.getLogger(__name__)


def _lakehouse(spark: SparkSession, folder: str) -> Lakehouse:
    return Lakehouse.for_source(spark, folder)


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _lakehouse(spark, folder).tables()


def _report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return reports.run_report(name, _tables(spark, folder))


# ---- equivalent SQL (DuckDB dialect) for jobs over the raw tables -------------------
# Each statement reads the raw tables as views named raw_customers, raw_orders, ...
# and states what its job returns; tests compare the job with it.

_SPACE = r"[\s\p{Z}\x{0B}\x{85}]"

VALIDATE_EMAIL_SQL = rf"""
SELECT src_file, src_line, email,
       coalesce(regexp_full_match(
           regexp_replace(email, '^{_SPACE}+|{_SPACE}+$', '', 'g'),
           '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}'), false) AS email_valid
FROM raw_customers
"""

INVALID_EMAILS_SQL = f"""
WITH flagged AS ({VALIDATE_EMAIL_SQL.replace("FROM raw_customers", "")
                  .replace("SELECT src_file", "SELECT customer_id, src_file")} FROM raw_customers)
SELECT customer_id, email, src_file, src_line,
       count(*) OVER (PARTITION BY src_file) AS invalid_in_file
FROM flagged WHERE NOT email_valid
"""

CLEAN_CURRENCY_SQL = r"""
SELECT src_file, src_line, total_amount,
       coalesce(CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     THEN try_cast(s AS DECIMAL(38,10)) END, 0)::DECIMAL(38,10) AS amount
FROM (SELECT *, regexp_replace(total_amount, '[$€£, ]', '', 'g') AS s FROM raw_orders)
"""

COERCE_NUMERIC_SQL = rf"""
SELECT src_file, src_line, duration_seconds,
       coalesce(CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)')
                     THEN try_cast(s AS DECIMAL(38,10)) END, 0)::DECIMAL(38,10) AS duration
FROM (SELECT *, regexp_replace(duration_seconds, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS s
      FROM raw_events)
"""

EXTRACT_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS rows, count(DISTINCT src_file) AS files "
    f"FROM raw_{name}"
    for name in ("customers", "products", "orders", "payments", "events"))

ROW_HASH_SQL = """
SELECT src_file, src_line, order_id,
       md5(coalesce(order_id, 'None') || coalesce(customer_id, 'None')
           || coalesce(product_id, 'None')
           || coalesce(CASE WHEN quantity = floor(quantity) AND abs(quantity) < 1e16
                            THEN CAST(CAST(quantity AS HUGEINT) AS VARCHAR) || '.0'
                            ELSE CAST(quantity AS VARCHAR) END, 'None')
           || coalesce(unit_price, 'None') || coalesce(total_amount, 'None')
           || coalesce(order_date, 'None') || coalesce(order_status, 'None')
           || coalesce(payment_id, 'None')) AS row_hash
FROM raw_orders
"""

# ---- column cleansing over raw rows ----------------------------------------------

def clean_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order's date text next to its parsed ``timestamp_ntz``."""
    return read_raw(spark, folder, "orders").select(
        "src_file", "src_line", "order_date", clean_dates("order_date").alias("parsed"))


def clean_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order's total text next to its cleaned amount (unreadable gives 0)."""
    return read_raw(spark, folder, "orders").select(
        "src_file", "src_line", "total_amount", clean_currency("total_amount").alias("amount"))


def validate_email_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered customer email with its well-formedness flag."""
    return read_raw(spark, folder, "customers").select(
        "src_file", "src_line", "email", email_flag("email").alias("email_valid"))


def coerce_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw event's duration text next to its number (bad or missing gives 0)."""
    return read_raw(spark, folder, "events").select(
        "src_file", "src_line", "duration_seconds",
        coerce_numeric("duration_seconds").alias("duration"))


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders cleaned and conformed to the staging columns and types."""
    return stage_frame(read_raw(spark, folder, "orders"), SPECS["orders"])


ORDER_HASH_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                      "total_amount", "order_date", "order_status", "payment_id"]


def row_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    """An MD5 fingerprint of every delivered order row's business columns."""
    raw = read_raw(spark, folder, "orders")
    cols = [python_float_text("quantity") if c == "quantity" else F.col(c)
            for c in ORDER_HASH_COLUMNS]
    return raw.select("src_file", "src_line", "order_id", row_hash_of(*cols).alias("row_hash"))


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered customer rows with a malformed email, with the count per delivered file."""
    raw = read_raw(spark, folder, "customers")
    bad = raw.where(~email_flag("email")).select("customer_id", "email", "src_file", "src_line")
    per_file = bad.groupBy("src_file").agg(F.count(F.lit(1)).alias("invalid_in_file"))
    return bad.join(per_file, "src_file").select(
        "customer_id", "email", "src_file", "src_line", "invalid_in_file")


# ---- staging and data quality ----------------------------------------------------

def _staged(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    lake = _lakehouse(spark, folder)
    lake.ensure_staged()
    return lake.staged(dataset)


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The staged customers table (written with its rejects)."""
    return _staged(spark, folder, "customers")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "orders")


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "products")


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "events")


def stage_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "payments")


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all five datasets (replacing the staging tables) and report each outcome."""
    return _lakehouse(spark, folder).load_staging()


def data_quality_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _lakehouse(spark, folder).rejects()


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_rejects(_lakehouse(spark, folder).rejects())


def rejected_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sample_of_rejects(_lakehouse(spark, folder).rejects())


# ---- warehouse -------------------------------------------------------------------

def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the star schema; rows written per table."""
    return _lakehouse(spark, folder).build()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _lakehouse(spark, folder).table(name)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_product")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_date")


def dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_payment")


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "fact_orders")


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "fact_events")


# ---- reports ---------------------------------------------------------------------

def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "top_customers")


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "monthly_revenue")


def popular_products(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "popular_products")


def top_buyers_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "top_buyers_last_activity")


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "customers_without_orders")


def order_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "order_status_distribution")


def payment_method_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "payment_method_analysis")


def event_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "event_behavior")


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "product_margin")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "customer_segments")


# ---- warehouse checks ------------------------------------------------------------

def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key and length violations of the built warehouse, one row per violation."""
    return checks.check_constraints(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(_tables(spark, folder))


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lakehouse(spark, folder)
    return checks.lookup_misses(_tables(spark, folder), lake.staged("orders"),
                                lake.staged("events"))


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load a lakehouse of its own from the deliveries, then recreate all its tables empty."""
    lake = Lakehouse(spark, folder, fresh_work_path(spark, "reset"))
    lake.build()
    return lake.reset()


def extract_sources(spark: SparkSession, folder: str) -> DataFrame:
    return raw_sources.extract_sources(spark, folder)


# ---- delivery history ------------------------------------------------------------

def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return raw_sources.read_all_raw(spark, folder)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.duplicate_deliveries(_raw(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.late_arrivals(_raw(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.order_status_history(read_raw(spark, folder, "orders"))


def payment_retries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.payment_retries(read_raw(spark, folder, "payments"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.customer_history(_staged(spark, folder, "customers"))


def profile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every source column of the five deliveries profiled as delivered."""
    return deliveries.profile_deliveries(_raw(spark, folder))


def trace_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every delivered row, per file."""
    return deliveries.trace_deliveries(_raw(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.payment_reconciliation(_table(spark, folder, "fact_orders"),
                                             _staged(spark, folder, "payments"))


# ---- analytics -------------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_active_users(_staged(spark, folder, "events"))


def approx_unique_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_unique_customers_monthly(_tables(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(_tables(spark, folder))


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_pages(_staged(spark, folder, "events"))


def sessionize_events(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sessionize_events(_staged(spark, folder, "events"))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.conversion_funnel(_staged(spark, folder, "events"))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_pages(_staged(spark, folder, "events"))


def product_views_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_views_to_orders(_staged(spark, folder, "events"),
                                             _tables(spark, folder))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return analytics.customer_360(tables, _staged(spark, folder, "customers"),
                                  _staged(spark, folder, "events"))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_monthly_revenue(_tables(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_retention(_tables(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rfm_scores(_tables(spark, folder))


def co_purchased_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.co_purchased_products(_tables(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for each customer, by what buyers of its products also ordered."""
    tables = _tables(spark, folder)
    pairs = fresh_work_path(spark, "product-pairs")
    analytics.co_purchased_products(tables).write.parquet(pairs)
    return analytics.recommend_products(tables, spark.read.parquet(pairs))


def customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct ordering customers per day, month and year, from one stored table."""
    path = fresh_work_path(spark, "daily-customer-sets")
    analytics.daily_customer_sets(_tables(spark, folder)).write.parquet(path)
    return analytics.customers_by_period(spark.read.parquet(path))


def attribute_orders_to_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its customer's last site session before it."""
    return timelines.attribute_orders_to_sessions(_staged(spark, folder, "orders"),
                                                  _staged(spark, folder, "events"))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Site sessions that filled a cart without a purchase, for reminders."""
    tables = _tables(spark, folder)
    return timelines.abandoned_carts(_staged(spark, folder, "events"), _staged(spark, folder, "orders"),
                                     tables["dim_customer"], tables["dim_product"])


def withdraw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Take the deliveries of November 2025 out again, on a branch of the built warehouse."""
    lake = _lakehouse(spark, folder)
    lake.tables()
    return withdrawal.withdraw_deliveries(
        lake.branch(fresh_work_path(spark, "withdrawn"), with_staging=True),
        dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1))


def segment_revenue_as_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the customer's segment when ordering, and by that of today."""
    return timelines.segment_revenue_as_ordered(_staged(spark, folder, "orders"),
                                                customer_history(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order month as known when the month closed, and as known now."""
    return timelines.revenue_restatement(_staged(spark, folder, "orders"))


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_identity_resolution(_table(spark, folder, "dim_customer"))


# ---- incremental load ------------------------------------------------------------

def _incremental_lakehouse(spark: SparkSession, folder: str) -> Lakehouse:
    """The lakehouse that receives day-by-day upserts (separate from full refreshes)."""
    digest = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return Lakehouse(spark, folder, durable_path(spark, "incremental", digest))


def _loader(spark: SparkSession, folder: str) -> IncrementalLoader:
    staging = _lakehouse(spark, folder)
    staging.ensure_staged()
    return IncrementalLoader(_incremental_lakehouse(spark, folder), staged_from=staging)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the deliveries batch day by batch day; inserts and updates per day and table."""
    return _loader(spark, folder).run()


def resume_load(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the incremental load: committed days are skipped, the rest applied."""
    return _loader(spark, folder).run()


def incremental_load_chunked(spark: SparkSession, folder: str) -> DataFrame:
    """The day-by-day load from the raw deliveries, committed every 400 batch days."""
    lake = Lakehouse(spark, folder, fresh_work_path(spark, "chunked-load"))
    return IncrementalLoader(lake, chunk_days=400).run()


def repair_late_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Fill fact keys whose dimension row landed later, on a branch of the loaded warehouse."""
    loader = _loader(spark, folder)
    loader.run()
    return repair.repair_late_lookups(
        loader.lake.branch(fresh_work_path(spark, "repaired")),
        {name: _staged(spark, folder, name) for name in ("orders", "events")})


# ---- landed files ----------------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(data_file(folder, "landing_files"))


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_csv_bodies(_landing(spark, folder))


def read_json_array(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_json_arrays(_landing(spark, folder))


def read_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_json_envelopes(_landing(spark, folder))


def read_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_json_columns(_landing(spark, folder))


def read_xml_events(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_xml_records(_landing(spark, folder), "event")


def read_xml_autodetect(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_xml_records(_landing(spark, folder), None)


def read_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that are empty or unparseable, kept out of every reader's output.

    Each quarantined file is logged; the list is written to the work area
    first so that logging and the returned table agree.
    """
    path = fresh_work_path(spark, "quarantine")
    landing.quarantined_files(_landing(spark, folder)).write.parquet(path)
    found = spark.read.parquet(path)
    for row in found.toLocalIterator():
        log.warning("quarantined %s (%s): %s", row.file_path, row.file_format, row.reason)
    return found


# ---- layout and the whole run ----------------------------------------------------

def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order fact and product dimension in lookup layouts; the fact read back."""
    root = fresh_work_path(spark, "clustered")
    paths = layout.write_clustered(_tables(spark, folder), root)
    return spark.read.parquet(paths["fact_orders"]).select(
        "order_id", "customer_sk", "date_sk", "total_amount")


def write_clustered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event fact for lookups by day and by customer; every event with its file."""
    tables = _tables(spark, folder)
    path, _ = layout.write_events_by_day_and_customer(tables["fact_events"],
                                                      fresh_work_path(spark, "clustered-events"))
    stored = spark.read.parquet(path).select(
        "event_id", "customer_sk", "date_sk", F.col("_metadata.file_name").alias("file"))
    return (stored.join(tables["dim_customer"].select("customer_sk", "customer_id"), "customer_sk",
                        "left")
            .join(broadcast_if_small(tables["dim_date"].select("date_sk", "date")), "date_sk", "left")
            .select("event_id", "customer_sk", "date_sk", "customer_id", "date", "file"))


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deliveries through staging and the warehouse to the ten reports; rows per report."""
    return pipeline.run_etl(_lakehouse(spark, folder))


# ---- models ----------------------------------------------------------------------

def kmeans_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural customer segments from k-means over order and clickstream features."""
    return models.kmeans_segments(_tables(spark, folder), _staged(spark, folder, "events"))


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's probability of ordering in the next 30 days."""
    return models.purchase_propensity(_tables(spark, folder), _staged(spark, folder, "events"))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Order and clickstream features per customer, as the customer models use them."""
    return models.customer_features(_tables(spark, folder), _staged(spark, folder, "events"))
