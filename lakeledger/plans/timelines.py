"""Orders against what was true at their time: sessions, customer segments, month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import page_path, validate_email
from ..operators.asof import first_after, last_before
from ..operators.latest import latest_per_key
from ..operators.sessions import sessionize
from ..schemas import DELIVERY_ORDER
from .analytics import timed_events


def current_orders(stg_orders: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each order's latest delivery."""
    return latest_per_key(stg_orders.select("order_id", *columns, *DELIVERY_ORDER),
                          "order_id").select("order_id", *columns)


def attribute_orders_to_sessions(stg_orders: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Every order with its customer's last site session before it.

    ``entry_page`` is the page of the session's first event, without query; among events at the same
    time that with the smallest id. Orders without an earlier session stay, with NULLs.
    """
    events = timed_events(stg_events.withColumn("event", F.col("event_id")),
                          "event", "user_id", "page_visited").where("user_id is not null")
    first = F.min(F.struct("event_date", "event", "page_visited")).alias("first")
    sessions = (sessionize(events, "user_id", "event_date").groupBy("user_id", "session_start")
                .agg(first).select(F.col("user_id").alias("customer_id"), "session_start",
                                   page_path("first.page_visited").alias("entry_page")))
    orders = current_orders(stg_orders, "customer_id", "order_date", "total_amount")
    credited = last_before(orders, sessions, "customer_id", "order_date", "session_start", "session")
    return credited.select(
        "order_id", "total_amount", "session.session_start", "session.entry_page",
        F.timestamp_diff("MINUTE", F.col("session.session_start"), F.col("order_date"))
        .alias("minutes_since"))


PRODUCT_FOLDER = "/product/"


def abandoned_carts(stg_events: DataFrame, stg_orders: DataFrame, dim_customer: DataFrame,
                    dim_product: DataFrame) -> DataFrame:
    """Known customers' site sessions that filled a cart and ended without a purchase.

    ``product_ids`` are the known products whose pages the session added from, in text order.
    ``next_order_at`` is the customer's first order after the session's last event. An email that is
    not well formed is NULL.
    """
    events = timed_events(stg_events, "user_id", "event_type", "page_visited").where(
        "user_id is not null")
    page, added = page_path("page_visited"), F.col("event_type") == "add_to_cart"
    product = F.when(added & page.startswith(PRODUCT_FOLDER),
                     F.substr(page, F.lit(len(PRODUCT_FOLDER) + 1)))
    # Reduced to one row per session and product first: an automated account's session can be long.
    parts = (sessionize(events, "user_id", "event_date").withColumn("product_id", product)
             .groupBy("user_id", "session_start", "product_id")
             .agg(F.max("event_date").alias("last_event"), F.count_if(added).alias("added"),
                  F.count_if(F.col("event_type") == "purchase").alias("bought")))
    known = dim_product.select("product_id", F.col("product_id").alias("known"))
    carts = (parts.join(known, "product_id", "left").groupBy("user_id", "session_start")
             .agg(F.max("last_event").alias("last_event"), F.sum("added").alias("added"),
                  F.sum("bought").alias("bought"),
                  F.sort_array(F.collect_list("known")).alias("product_ids"))
             .where("added > 0 and bought = 0").withColumnRenamed("user_id", "customer_id")
             .join(dim_customer.select("customer_id", "email"), "customer_id"))
    orders = current_orders(stg_orders, "customer_id", "order_date").drop("order_id")
    return first_after(carts, orders, "customer_id", "last_event", "order_date", "next").select(
        "customer_id", "session_start", F.when(validate_email("email"), F.col("email")).alias("email"),
        "product_ids", F.col("next.order_date").alias("next_order_at"))


def segment_revenue_as_ordered(stg_orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly orders and revenue by the customer's segment when ordering, and by that of today.

    ``versions`` are the delivered versions of each customer with the time from which each is
    valid. An order before all of them counts for the first one. Orders of customers without any
    version, and undated ones, are left out of both views.
    """
    orders = current_orders(stg_orders, "customer_id", "order_date", "total_amount").where(
        "order_date is not null and customer_id is not null")
    ends = versions.groupBy("customer_id").agg(
        F.min(F.struct("version", "customer_segment"))["customer_segment"].alias("first_segment"),
        F.max(F.struct("version", "customer_segment"))["customer_segment"].alias("segment_now"))
    valid = versions.select("customer_id", "valid_from", "version", "customer_segment")
    dated = last_before(orders, valid, "customer_id", "order_date", "valid_from", "then").join(
        ends, "customer_id")
    then = F.when(F.col("then").isNull(), F.col("first_segment")).otherwise(
        F.col("then.customer_segment"))
    views = F.explode(F.array(
        F.struct(then.alias("customer_segment"), F.lit(True).alias("as_ordered")),
        F.struct(F.col("segment_now").alias("customer_segment"), F.lit(False).alias("as_ordered"))))
    counted = dated.select(F.trunc("order_date", "month").alias("month"), "total_amount",
                           views.alias("v")).select("month", "total_amount", "v.*")

    def revenue(chosen):
        return F.coalesce(F.sum(F.when(chosen, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")

    old = F.col("as_ordered")
    return counted.groupBy("month", "customer_segment").agg(
        F.count_if(old).alias("orders_then"), revenue(old).alias("revenue_then"),
        F.count_if(~old).alias("orders_now"), revenue(~old).alias("revenue_now"))


def revenue_restatement(stg_orders: DataFrame) -> DataFrame:
    """Orders and revenue per order month, as known when the month closed and as known now.

    Months close when the next one begins, so of an order's deliveries only the last one landed
    in each month can matter. That leaves one row per order and landing month, each of which was
    the order's state at the close of every month from its own until the next row's.
    """
    states = latest_per_key(
        stg_orders.select("order_id", "order_date", "total_amount", *DELIVERY_ORDER,
                          F.trunc("ingested_at", "month").alias("landed")), ["order_id", "landed"])
    by_order = Window.partitionBy("order_id")
    month = F.trunc("order_date", "month")
    timed = (states.withColumn("replaced", F.lead("landed").over(by_order.orderBy("landed")))
             .withColumn("first_landed", F.min("landed").over(by_order)).withColumn("month", month))
    at_close = (F.col("landed") <= F.col("month")) & (
        F.col("replaced").isNull() | (F.col("replaced") > F.col("month")))
    now = F.col("replaced").isNull()

    def revenue(chosen):
        return F.coalesce(F.sum(F.when(chosen, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")

    totals = timed.where("month is not null").where(at_close | now).groupBy("month").agg(
        F.count_if(at_close).alias("closed_orders"), revenue(at_close).alias("closed_revenue"),
        F.count_if(now).alias("current_orders"), revenue(now).alias("current_revenue"),
        F.count_if(now & (F.col("first_landed") > F.col("month"))).alias("late_orders"))
    return totals.withColumn("restated", (F.col("current_revenue") - F.col("closed_revenue"))
                             .cast("decimal(21,2)"))
