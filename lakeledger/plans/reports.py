"""The ten warehouse reports, as functions from star-schema tables to a DataFrame.

Shared conventions: means are exact means of non-NULL values (``sum / count``
on decimals, never a double average) rounded half away from zero; no report
filters on order status. Reports aggregate the fact by its key before joining
the dimension, so joins see one row per customer or product instead of one
per order, and top-k reports join only their k winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``round(total / count, scale)`` in decimal arithmetic; NULL when count is 0."""
    quotient = F.try_divide(total.cast("decimal(30,10)"), count.cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal(20,{scale})")


def mean_of(column: str, scale: int = 2) -> Column:
    return exact_mean(F.sum(column), F.count(column), scale)


def money_sum(column: str) -> Column:
    return F.sum(column).cast("decimal(20,2)")


def top_customers(fact_orders: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total order amount."""
    per_customer = (fact_orders.where(F.col("customer_sk").isNotNull())
                    .groupBy("customer_sk")
                    .agg(F.count("order_id").alias("total_orders"),
                         money_sum("total_amount").alias("total_purchase_amount"),
                         mean_of("total_amount").alias("avg_order_value")))
    best = per_customer.orderBy(F.desc_nulls_first("total_purchase_amount"),
                                F.asc("customer_sk")).limit(k)
    return (best.join(dim_customer.select("customer_sk", "customer_name", "email"), "customer_sk")
            .orderBy(F.desc_nulls_first("total_purchase_amount"), F.asc("customer_sk"))
            .select("customer_name", "email", "total_orders", "total_purchase_amount",
                    "avg_order_value"))


def _dated(fact_orders: DataFrame, dim_date: DataFrame, *date_cols: str) -> DataFrame:
    days = broadcast_if_small(dim_date.select("date_sk", *date_cols))
    return fact_orders.where(F.col("date_sk").isNotNull()).join(days, "date_sk")


def monthly_revenue(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, revenue, mean order value and distinct customers per calendar month."""
    dated = _dated(fact_orders, dim_date, "year", "month", "month_name")
    return (dated.groupBy("year", "month", "month_name")
            .agg(F.count("order_id").alias("order_count"),
                 money_sum("total_amount").alias("revenue"),
                 mean_of("total_amount").alias("avg_order_value"),
                 F.count_distinct("customer_sk").alias("unique_customers"))
            .orderBy(F.desc("year"), F.desc("month"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "month_name",
                    "order_count", "revenue", "avg_order_value", "unique_customers"))


def popular_products(fact_orders: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold."""
    per_product = (fact_orders.where(F.col("product_sk").isNotNull())
                   .groupBy("product_sk")
                   .agg(F.count("order_id").alias("order_count"),
                        F.sum("quantity").cast("long").alias("total_quantity_sold"),
                        money_sum("total_amount").alias("total_revenue"),
                        mean_of("unit_price").alias("avg_unit_price")))
    order = [F.desc_nulls_first("total_quantity_sold"), F.asc("product_sk")]
    best = per_product.orderBy(*order).limit(k)
    return (best.join(dim_product.select("product_sk", "product_name", "category"), "product_sk")
            .orderBy(*order)
            .select("product_name", "category", "order_count", "total_quantity_sold",
                    "total_revenue", "avg_unit_price"))


def top_buyers_last_activity(fact_orders: DataFrame, dim_customer: DataFrame,
                             dim_date: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the most dated orders, with spend, last order date and rank.

    The rank (with gaps) is computed after the top-k: any customer with more
    orders than a row of the top k is itself in the top k, so ranking the k
    rows gives the same rank as ranking every customer, without a window
    over all customers in one partition.
    """
    dated = _dated(fact_orders.where(F.col("customer_sk").isNotNull()), dim_date, "date")
    per_customer = (dated.groupBy("customer_sk")
                    .agg(F.count("order_id").alias("order_count"),
                         money_sum("total_amount").alias("total_spent"),
                         F.max("date").alias("last_activity_date")))
    best = per_customer.orderBy(F.desc("order_count"), F.asc("customer_sk")).limit(k)
    ranked = best.withColumn("purchase_rank",
                             F.rank().over(Window.orderBy(F.desc("order_count"))).cast("int"))
    return (ranked.join(dim_customer.select("customer_sk", "customer_name", "email"),
                        "customer_sk")
            .orderBy(F.desc("order_count"), F.asc("customer_sk"))
            .select("customer_name", "email", "order_count", "total_spent",
                    "last_activity_date", "purchase_rank"))


def customers_without_orders(dim_customer: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Customers with no order in the fact, newest registration first (NULL first)."""
    ordered = fact_orders.where(F.col("customer_sk").isNotNull()).select("customer_sk").distinct()
    return (dim_customer.join(ordered, "customer_sk", "left_anti")
            .orderBy(F.desc_nulls_first("registration_date"), F.asc("customer_id"))
            .select("customer_id", "customer_name", "email", "registration_date",
                    "customer_segment"))


def order_status_distribution(fact_orders: DataFrame) -> DataFrame:
    """Orders, total and mean amount per exact order status text (NULL is a group)."""
    return (fact_orders.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 money_sum("total_amount").alias("total_amount"),
                 mean_of("total_amount").alias("avg_amount"))
            .orderBy(F.desc("order_count"), F.asc_nulls_first("order_status")))


def payment_method_analysis(fact_orders: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Order revenue, orders and distinct customers per payment method."""
    paid = (fact_orders.where(F.col("payment_sk").isNotNull())
            .join(dim_payment.select("payment_sk", "payment_method"), "payment_sk"))
    return (paid.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 money_sum("total_amount").alias("total_revenue"),
                 mean_of("total_amount").alias("avg_payment_amount"),
                 F.count_distinct("customer_sk").alias("unique_customers"))
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("payment_method")))


def event_behavior(fact_events: DataFrame) -> DataFrame:
    """Events, distinct users, mean duration and active days per exact event type."""
    return (fact_events.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("customer_sk").alias("unique_users"),
                 mean_of("duration_seconds", 0).alias("avg_duration_seconds"),
                 F.count_distinct("date_sk").alias("active_days"))
            .orderBy(F.desc("event_count"), F.asc_nulls_first("event_type")))


def product_margin(fact_orders: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest margin, among positive cost and revenue.

    The cost of a product is the same on all its orders, so
    ``sum(quantity * cost)`` is ``cost * sum(quantity)``: the fact is reduced
    to one row per product before the join.
    """
    per_product = (fact_orders.where(F.col("product_sk").isNotNull())
                   .groupBy("product_sk")
                   .agg(F.sum("total_amount").alias("revenue"),
                        F.sum("quantity").alias("units")))
    costed = dim_product.where(F.col("cost") > 0).select(
        "product_sk", "product_name", "category", "cost")
    joined = per_product.join(costed, "product_sk").where(F.col("revenue") > 0)
    total_cost = (F.col("cost") * F.col("units").cast("decimal(20,0)")).cast("decimal(38,2)")
    margin = (F.col("revenue") - F.col("total_cost")).cast("decimal(38,2)")
    pct = F.round(F.try_divide(F.col("total_margin").cast("decimal(20,2)") * 100,
                               F.col("revenue")), 2).cast("decimal(20,2)")
    order = [F.desc_nulls_first("total_margin"), F.asc("product_sk")]
    return (joined.withColumn("total_cost", total_cost)
            .withColumn("total_margin", margin)
            .withColumn("margin_percentage", pct)
            .orderBy(*order).limit(k)
            .select("product_name", "category",
                    F.col("revenue").cast("decimal(20,2)").alias("revenue"),
                    "total_cost", "total_margin", "margin_percentage"))


def customer_segments(dim_customer: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per segment: customers and the means of orders, spend, active days and order value.

    Customers without orders count as 0 in the order and day means and are
    left out of the spend and order-value means.
    """
    per_customer = (fact_orders.where(F.col("customer_sk").isNotNull())
                    .groupBy("customer_sk")
                    .agg(F.count("order_id").alias("orders"),
                         F.sum("total_amount").alias("spent"),
                         F.count_distinct("date_sk").alias("days")))
    members = (dim_customer.select("customer_sk", "customer_segment")
               .join(per_customer, "customer_sk", "left")
               .select("customer_segment",
                       F.coalesce("orders", F.lit(0)).alias("orders"),
                       "spent",
                       F.coalesce("days", F.lit(0)).alias("days"),
                       F.try_divide(F.col("spent"), F.col("orders").cast("decimal(20,0)"))
                       .alias("ratio")))
    ratio_mean = F.round(F.try_divide(F.sum("ratio"), F.count("ratio").cast("decimal(20,0)")),
                         2).cast("decimal(20,2)")
    return (members.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers_count"),
                 mean_of("orders").alias("avg_orders"),
                 mean_of("spent").alias("avg_spent"),
                 mean_of("days").alias("avg_active_days"),
                 ratio_mean.alias("avg_order_value"))
            .orderBy(F.desc_nulls_first("avg_spent"), F.asc_nulls_first("customer_segment")))


REPORTS = [
    "top_customers", "monthly_revenue", "popular_products", "top_buyers_last_activity",
    "customers_without_orders", "order_status_distribution", "payment_method_analysis",
    "event_behavior", "product_margin", "customer_segments",
]


def run_report(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run one report by name over a dict of warehouse tables."""
    t = tables
    return {
        "top_customers": lambda: top_customers(t["fact_orders"], t["dim_customer"]),
        "monthly_revenue": lambda: monthly_revenue(t["fact_orders"], t["dim_date"]),
        "popular_products": lambda: popular_products(t["fact_orders"], t["dim_product"]),
        "top_buyers_last_activity": lambda: top_buyers_last_activity(
            t["fact_orders"], t["dim_customer"], t["dim_date"]),
        "customers_without_orders": lambda: customers_without_orders(
            t["dim_customer"], t["fact_orders"]),
        "order_status_distribution": lambda: order_status_distribution(t["fact_orders"]),
        "payment_method_analysis": lambda: payment_method_analysis(
            t["fact_orders"], t["dim_payment"]),
        "event_behavior": lambda: event_behavior(t["fact_events"]),
        "product_margin": lambda: product_margin(t["fact_orders"], t["dim_product"]),
        "customer_segments": lambda: customer_segments(t["dim_customer"], t["fact_orders"]),
    }[name]()
