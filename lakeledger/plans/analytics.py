"""Analytics over the warehouse and the staged clickstream.

Clickstream analyses use each event's latest delivery from staging (its
parsed ``event_date`` keeps the time of day, which the fact drops); order
analyses use the warehouse facts and dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import page_path, validate_email
from ..operators.graph import connected_components
from ..operators.joins import broadcast_if_small
from ..operators.keys import assign_surrogate_keys, running_total_before
from ..operators.latest import latest_per_key
from ..operators.pairs import co_occurrence
from ..operators.scores import best_others
from ..operators.sessions import sessions
from ..operators.sketches import heavy_hitters
from ..schemas import DELIVERY_ORDER
from ..session import fresh_work_path


def latest_events(stg_events: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each non-NULL event_id's latest staged delivery.

    Only these columns are read and shuffled; page addresses can be long.
    """
    return latest_per_key(stg_events.select("event_id", *columns, *DELIVERY_ORDER),
                          "event_id").select(*columns)


def timed_events(stg_events: DataFrame, *columns: str) -> DataFrame:
    """``event_date`` and the named columns of latest deliveries whose time parsed."""
    return latest_events(stg_events, "event_date", *columns).where(
        F.col("event_date").isNotNull())


def _dated_orders(tables: dict[str, DataFrame], *cols: str) -> DataFrame:
    days = broadcast_if_small(tables["dim_date"].select("date_sk", *cols))
    return tables["fact_orders"].where(F.col("date_sk").isNotNull()).join(days, "date_sk")


# ---- approximate aggregates ------------------------------------------------------

def approx_daily_active_users(stg_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and a HyperLogLog++ estimate of distinct users per event day."""
    events = timed_events(stg_events, "user_id")
    return (events.groupBy(F.to_date("event_date").alias("event_day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("active_users_est")))


def approx_unique_customers_monthly(tables: dict[str, DataFrame],
                                    rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct customers per month."""
    dated = _dated_orders(tables, "year", "month")
    return (dated.groupBy("year", "month")
            .agg(F.count("order_id").alias("order_count"),
                 F.approx_count_distinct("customer_sk", rsd).cast("double")
                 .alias("unique_customers_est"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    "order_count", "unique_customers_est"))


def approx_order_value_quantiles(tables: dict[str, DataFrame],
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order total per month from a quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group whose rank error
    is at most ``1 / accuracy`` of the group's rows.
    """
    dated = _dated_orders(tables, "year", "month")
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (dated.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "orders",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_pages(stg_events: DataFrame, k: int = 20, counters: int = 2000) -> DataFrame:
    """The ``k`` most visited pages from a mergeable heavy-hitters summary, one pass."""
    pages = latest_events(stg_events, "page_visited").select(
        page_path("page_visited").alias("page"))
    hitters = heavy_hitters(pages, "page", counters)
    return (hitters.orderBy(F.desc("estimate"), F.asc("value")).limit(k)
            .select(F.col("value").alias("page"), F.col("estimate").alias("events_est")))


# ---- clickstream -----------------------------------------------------------------

def sessionize_events(stg_events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """User sessions split at gaps of more than ``gap_seconds``."""
    events = timed_events(stg_events, "user_id", "page_visited", "event_type").where(
        F.col("user_id").isNotNull())
    return sessions(events, "user_id", "event_date", "page_visited", "event_type",
                    gap_seconds).select("user_id", "session_start", "session_end", "events",
                                        "pages", "has_purchase")


def conversion_funnel(stg_events: DataFrame) -> DataFrame:
    """Per event day: users who viewed, added to cart and purchased, and the conversion."""
    events = timed_events(stg_events, "user_id", "event_type")

    def users(kind: str):
        return F.count_distinct(F.when(F.col("event_type") == kind, F.col("user_id")))

    daily = (events.groupBy(F.to_date("event_date").alias("event_day"))
             .agg(users("view").alias("viewers"), users("add_to_cart").alias("carters"),
                  users("purchase").alias("buyers")))
    return daily.withColumn("conversion", F.when(
        F.col("viewers") > 0, F.col("buyers").cast("double") / F.col("viewers")))


def top_pages(stg_events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed pages with distinct viewers and mean duration."""
    pages = (latest_events(stg_events, "page_visited", "user_id", "duration_seconds")
             .select(page_path("page_visited").alias("page"), "user_id", "duration_seconds")
             .where(F.col("page").isNotNull()))
    return (pages.groupBy("page")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("viewers"),
                 F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration"))
            .orderBy(F.desc("events"), F.asc("page")).limit(k))


PRODUCT_PAGE = r"^/product/(.+)$"


def product_views_to_orders(stg_events: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per product: clickstream views and viewers against orders placed."""
    views = (latest_events(stg_events, "event_type", "page_visited", "user_id")
             .where(F.col("event_type") == "view")
             .select(F.regexp_extract(page_path("page_visited"), PRODUCT_PAGE, 1)
                     .alias("product_id"), "user_id")
             .where(F.col("product_id") != "")
             .groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("views"),
                  F.count_distinct("user_id").alias("viewers")))
    orders = (tables["fact_orders"].where(F.col("product_sk").isNotNull())
              .groupBy("product_sk").agg(F.count(F.lit(1)).alias("orders")))
    products = tables["dim_product"].select("product_id", "product_sk")
    joined = (products.join(views, "product_id", "left").join(orders, "product_sk", "left")
              .select("product_id",
                      F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                      F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))
    return joined.withColumn("views_per_order", F.when(
        F.col("orders") > 0, F.col("views").cast("double") / F.col("orders")))


# ---- customers and orders --------------------------------------------------------

def customer_360(tables: dict[str, DataFrame], stg_customers: DataFrame,
                 stg_events: DataFrame) -> DataFrame:
    """One profile row per customer: email validity, orders, spend and clickstream activity."""
    latest_email = latest_per_key(
        stg_customers.select("customer_id", "email_valid", *DELIVERY_ORDER), "customer_id")
    dated = _dated_orders(tables, "date").select("order_id", "customer_sk", "date")
    orders = (tables["fact_orders"].where(F.col("customer_sk").isNotNull())
              .groupBy("customer_sk")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent")))
    dates = (dated.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk")
             .agg(F.min("date").alias("first_order_date"), F.max("date").alias("last_order_date")))
    events = (latest_events(stg_events, "user_id", "event_date").where(F.col("user_id").isNotNull())
              .groupBy(F.col("user_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("events"), F.max("event_date").alias("last_event_at")))
    return (tables["dim_customer"].select("customer_sk", "customer_id")
            .join(latest_email, "customer_id", "left")
            .join(orders, "customer_sk", "left")
            .join(dates, "customer_sk", "left")
            .join(events, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("email_valid", validate_email(F.lit(None))).alias("email_valid"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("spent", F.lit(0)).cast("decimal(20,2)").alias("spent"),
                    "first_order_date", "last_order_date",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    "last_event_at"))


def category_monthly_revenue(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders, units and revenue per product category and calendar month.

    The fact is first reduced to one row per (product, day), then joined to
    the product and date dimensions and regrouped.
    """
    per_day = (tables["fact_orders"]
               .where(F.col("product_sk").isNotNull() & F.col("date_sk").isNotNull())
               .groupBy("product_sk", "date_sk")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                    F.sum("total_amount").alias("revenue")))
    days = broadcast_if_small(tables["dim_date"].select("date_sk", "year", "month"))
    joined = (per_day.join(tables["dim_product"].select("product_sk", "category"), "product_sk")
              .join(days, "date_sk"))
    return (joined.groupBy("year", "month", "category")
            .agg(F.sum("orders").cast("long").alias("orders"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
            .orderBy("year", "month", F.desc_nulls_first("revenue"), F.asc_nulls_first("category"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "category", "orders",
                    "units", "revenue"))


def cohort_retention(tables: dict[str, DataFrame]) -> DataFrame:
    """Per first-order month: customers ordering again in each later month."""
    dated = (_dated_orders(tables, "date").where(F.col("customer_sk").isNotNull())
             .select("customer_sk", F.trunc("date", "month").alias("month")).distinct())
    cohorts = dated.groupBy("customer_sk").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.year("month") * 12 + F.month("month")
             - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    active = (dated.join(cohorts, "customer_sk")
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).cast("double").alias("retention")))


def _score(customers: DataFrame, metric: str, better_is_smaller: bool, n: int,
           out: str) -> DataFrame:
    """One-to-five score from the rank of ``metric`` (ties share the smallest rank)."""
    values = customers.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    order = F.asc(metric) if better_is_smaller else F.desc(metric)
    ranked = running_total_before(values, [order], "_n", "_better")
    rank = F.col("_better") + 1
    score = 6 - (1 + F.floor(F.lit(5) * (rank - 1) / F.lit(n)))
    return ranked.select(metric, score.cast("int").alias(out))


def rfm_scores(tables: dict[str, DataFrame]) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored one to five.

    A rank is one plus the number of customers with a strictly better value;
    it is computed from the distinct values of each metric with a
    distributed running total, never a window over all customers.
    """
    all_dated = _dated_orders(tables, "date")
    latest_day = all_dated.agg(F.max("date")).first()[0]
    dated = all_dated.where(F.col("customer_sk").isNotNull())
    per_customer = (dated.groupBy("customer_sk")
                    .agg(F.max("date").alias("_last"), F.count("order_id").alias("frequency"),
                         F.sum("total_amount").cast("decimal(20,2)").alias("monetary"))
                    .withColumn("recency_days",
                                F.datediff(F.lit(latest_day), "_last").cast("int")))
    per_customer = per_customer.checkpoint(eager=True)
    n = per_customer.count()
    scored = (per_customer
              .join(_score(per_customer, "recency_days", True, n, "r_score"), "recency_days")
              .join(_score(per_customer, "frequency", False, n, "f_score"), "frequency")
              .join(_score(per_customer, "monetary", False, n, "m_score"), "monetary"))
    return (scored.join(tables["dim_customer"].select("customer_sk", "customer_id"), "customer_sk")
            .select("customer_id", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score"))


def co_purchased_products(tables: dict[str, DataFrame], hot_size: int = 2000) -> DataFrame:
    """Product pairs bought by at least two common customers."""
    bought = (tables["fact_orders"]
              .where(F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull())
              .select("customer_sk", "product_sk").distinct()
              .join(tables["dim_product"].select("product_sk", "product_id"), "product_sk"))
    pairs = co_occurrence(bought, "customer_sk", "product_id", 2, hot_size)
    return pairs.select(F.col("product_id_a").alias("product_a"),
                        F.col("product_id_b").alias("product_b"),
                        F.col("shared").alias("shared_customers"))


MIN_PHONE_DIGITS = 7


def customer_identity_resolution(dim_customer: DataFrame) -> DataFrame:
    """Group customers sharing a normalised valid email or a phone into identities."""
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    phone = F.regexp_replace("phone", r"[^0-9]", "")
    links = (dim_customer.select("customer_id", F.when(validate_email("email"),
                                                       F.concat(F.lit("e:"), email)).alias("v"))
             .unionByName(dim_customer.select("customer_id", F.when(
                 F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), phone)).alias("v")))
             .where(F.col("v").isNotNull()))
    labels = connected_components(dim_customer.select("customer_id"), links, "customer_id", "v")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("identity_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("identity_id"), "identity_size")


def recommend_products(tables: dict[str, DataFrame], pairs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products each customer has not ordered that buyers of its products ordered most.

    ``pairs`` comes from :func:`co_purchased_products`. A product's score is the sum of its shared
    customers with each of the customer's products.
    """
    spark = pairs.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    # Products are numbered in text order, which settles equal scores.
    products = kept(assign_surrogate_keys(
        tables["dim_product"].select("product_id", "product_sk"), ["product_id"], "n")
        .withColumn("n", F.col("n").cast("int")), "product-numbers")
    bought = kept(tables["fact_orders"]
                  .where("customer_sk is not null and product_sk is not null")
                  .select("customer_sk", "product_sk").distinct().join(products, "product_sk")
                  .select(F.col("customer_sk").alias("basket"), F.col("n").alias("item")), "bought")
    names = products.select("product_id", "n")
    numbered = (pairs.join(names.toDF("product_a", "a"), "product_a")
                .join(names.toDF("product_b", "b"), "product_b"))
    both_ways = kept(numbered.select(F.inline(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("other")))),
        F.col("shared_customers").alias("weight")), "shared-customers")
    customers = tables["dim_customer"].select(F.col("customer_sk").alias("basket"), "customer_id")
    return (best_others(bought, both_ways, k).join(names.withColumnRenamed("n", "item"), "item")
            .join(customers, "basket").select("customer_id", "position", "product_id", "score"))


# ---- exact distinct customers ----------------------------------------------------

def daily_customer_sets(tables: dict[str, DataFrame]) -> DataFrame:
    """Who ordered on each day, as bitmaps over surrogate keys: (date, bucket, customers).

    A row covers 32,768 keys, so a day needs one row per such range with a customer in it. Sets of
    any days are combined by ``bitmap_or_agg`` and counted exactly by ``bitmap_count``.
    """
    dated = _dated_orders(tables, "date").where("customer_sk is not null")
    return (dated.groupBy("date", F.bitmap_bucket_number("customer_sk").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_sk")).alias("customers")))


def customers_by_period(daily_sets: DataFrame) -> DataFrame:
    """Exact distinct customers per day, month and year from :func:`daily_customer_sets`."""
    frames = []
    for period in ("day", "month", "year"):
        start = F.col("date") if period == "day" else F.trunc("date", period)
        sets = (daily_sets.groupBy(start.alias("start"), "bucket")
                .agg(F.bitmap_or_agg("customers").alias("customers")))
        frames.append(sets.groupBy("start").agg(F.sum(F.bitmap_count("customers")).alias("customers"))
                      .select(F.lit(period).alias("period"), "start", "customers"))
    return reduce(DataFrame.unionByName, frames)
