"""Customer models trained with Spark ML: behavioural segments and purchase propensity.

Features are built by DataFrame aggregations over the warehouse and the
staged clickstream; training and scoring run as distributed Spark ML jobs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.sessions import sessions
from ..session import checkpoint_root, fresh_work_path
from .analytics import timed_events

log = logging.getLogger(__name__)

SEGMENT_FEATURES = ["orders", "spent", "avg_order_value", "active_days", "events",
                    "sessions", "purchase_events", "view_events"]


def _orders_by_customer(tables: dict[str, DataFrame], until: dt.date | None = None) -> DataFrame:
    days = broadcast_if_small(tables["dim_date"].select("date_sk", "date"))
    orders = (tables["fact_orders"].where(F.col("customer_sk").isNotNull())
              .join(days, "date_sk", "left"))
    if until is not None:
        orders = orders.where(F.col("date") <= F.lit(until))
    return orders


def _clickstream_features(stg_events: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    events = timed_events(stg_events, "user_id", "event_type").where(
        F.col("user_id").isNotNull())
    if until is not None:
        events = events.where(F.col("event_date") <= F.lit(until).cast("timestamp_ntz"))
    per_user = events.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchase_events"),
        F.count(F.when(F.col("event_type") == "view", 1)).alias("view_events"),
        F.max("event_date").alias("last_event_at"))
    # No feature counts pages, so their addresses, which can be long, are neither read nor shuffled.
    visits = (sessions(events, page="event_type").groupBy(F.col("user_id").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    return per_user.join(visits, "customer_id", "left")


def customer_features(tables: dict[str, DataFrame], stg_events: DataFrame,
                      until: dt.datetime | None = None) -> DataFrame:
    """Order and clickstream features per dim_customer row, using data up to ``until``."""
    orders = _orders_by_customer(tables, until.date() if until else None)
    per_customer = orders.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("double").alias("spent"),
        F.count_distinct("date").alias("active_days"),
        F.max("date").alias("last_order_date"))
    clicks = _clickstream_features(stg_events, until)
    features = (tables["dim_customer"].select("customer_sk", "customer_id")
                .join(per_customer, "customer_sk", "left")
                .join(clicks, "customer_id", "left"))
    zero = ["orders", "spent", "active_days", "events", "purchase_events", "view_events",
            "sessions"]
    features = features.fillna(0, subset=zero)
    return features.withColumn(
        "avg_order_value",
        F.when(F.col("orders") > 0, F.col("spent") / F.col("orders")).otherwise(F.lit(0.0)))


def kmeans_segments(tables: dict[str, DataFrame], stg_events: DataFrame, k: int = 4,
                    seed: int = 7) -> DataFrame:
    """Cluster customers into ``k`` behavioural segments.

    k-means runs on logarithms of the features, scaled: counts and amounts are long-tailed,
    and a few heavy customers would otherwise get segments of their own.
    """
    checkpoint_root(stg_events.sparkSession)
    features = customer_features(tables, stg_events)
    for c in SEGMENT_FEATURES:
        features = features.withColumn(c, F.col(c).cast("double")).withColumn(
            f"log_{c}", F.signum(c) * F.log1p(F.abs(c)))
    features = features.checkpoint()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in SEGMENT_FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def stored(model: PipelineModel, data: DataFrame, name: str) -> PipelineModel:
    """Save a fitted pipeline to the shared work area and load it back.

    The loaded model carries no training summary, which keeps it small and
    serializable when it is shipped to the executors for scoring.
    """
    path = fresh_work_path(data.sparkSession, f"model-{name}")
    model.write().save(path)
    return PipelineModel.load(path)


PROPENSITY_FEATURES = ["orders", "spent", "active_days", "events", "sessions",
                       "purchase_events", "view_events", "days_since_order",
                       "days_since_event"]


def _with_recency(features: DataFrame, as_of: dt.datetime) -> DataFrame:
    at = F.lit(as_of.date())
    return (features
            .withColumn("days_since_order", F.coalesce(
                F.datediff(at, "last_order_date"), F.lit(9999)).cast("double"))
            .withColumn("days_since_event", F.coalesce(
                F.datediff(at, F.to_date("last_event_at")), F.lit(9999)).cast("double")))


def purchase_propensity(tables: dict[str, DataFrame], stg_events: DataFrame,
                        horizon_days: int = 30, seed: int = 7) -> DataFrame:
    """Each customer's probability of ordering within ``horizon_days`` after the data ends.

    A logistic regression learns from history: features as of a cutoff
    ``horizon_days`` before the last order date, labelled by whether the
    customer ordered in the following ``horizon_days``. Customers who registered
    after the cutoff are not learned from. A held-out fifth of
    customers measures the model (area under ROC, logged). Scores use
    features as of the last order date.
    """
    checkpoint_root(stg_events.sparkSession)
    days = tables["dim_date"]
    last_day = days.join(tables["fact_orders"].select("date_sk").distinct(), "date_sk") \
        .agg(F.max("date")).first()[0]
    end = dt.datetime.combine(last_day, dt.time(23, 59, 59))
    cutoff = end - dt.timedelta(days=horizon_days)
    registered = tables["dim_customer"].where(
        F.coalesce(F.to_date("registration_date") <= F.lit(cutoff.date()), F.lit(True)))
    history = _with_recency(customer_features({**tables, "dim_customer": registered}, stg_events,
                                              cutoff), cutoff)
    later = (_orders_by_customer(tables)
             .where((F.col("date") > F.lit(cutoff.date())) & (F.col("date") <= F.lit(last_day)))
             .select("customer_sk").distinct().withColumn("label", F.lit(1.0)))
    labelled = history.join(later, "customer_sk", "left").fillna(0.0, subset=["label"])
    for c in PROPENSITY_FEATURES:
        labelled = labelled.withColumn(c, F.col(c).cast("double"))
    labelled = labelled.checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = stored(pipeline.fit(train), train, "propensity-holdout")
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    log.info("purchase propensity: held-out area under ROC %.3f", auc)
    final = stored(pipeline.fit(labelled), labelled, "propensity")
    current = _with_recency(customer_features(tables, stg_events, end), end)
    for c in PROPENSITY_FEATURES:
        current = current.withColumn(c, F.col(c).cast("double"))
    scored = final.transform(current)
    return scored.select("customer_id",
                         vector_to_array("probability")[1].alias("propensity"),
                         *PROPENSITY_FEATURES)
