"""Predictive models on the retention and funnel tables, trained with Spark MLlib.

Features are built with DataFrame expressions and the models (logistic and
linear regression, k-means) are MLlib estimators, so training and scoring run
distributed on the executors; nothing is collected to the driver except the
fitted coefficients.

* ``churn_propensity_model``: 180-day churn probability for customers too
  recent to be judged, learned from eligible customers' first orders.
* ``early_value_forecast``: expected 180-day revenue of recent customers.
* ``session_purchase_propensity``: purchase probability of open sessions,
  learned from the stage paths of sessions that already ended.
* ``customer_value_forecast``: every customer's orders and revenue in the coming
  year (see ``forecast``).
* ``customer_segments_kmeans``: recency / frequency / monetary segments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.common import month_start
from shoplens.operators import forecast, retention
from shoplens.plans.prepared import last_order_date, person_days, person_orders, valid_orders
from shoplens.session import workspace
from shoplens.sources.raw import RawTables
from shoplens.sources.sinks import replace_table

SEED = 7


def first_order_features(days: DataFrame, horizon: Column | None = None, window_days: int = 180) -> DataFrame:
    """Per person: traits of the first order alone, plus eligibility and the observed outcome.

    Outcome columns (``is_churned``, ``revenue_window``) are only meaningful for
    eligible persons, whose first order is at least ``window_days`` before
    ``horizon``, the latest date of all valid orders (by default that of ``days``).
    """
    horizon = last_order_date(days) if horizon is None else horizon
    hist = retention.customer_history(days, window_days)
    first_order = days.where(F.col("day_no") == 1).select(
        "user_key", F.coalesce(F.col("first_payment"), F.lit(0)).cast("double").alias("first_payment")
    )
    return (
        hist.join(first_order, "user_key")
        .withColumn("eligible", F.col("first_order_date") <= F.date_sub(horizon, window_days))
        .withColumn("channel", F.coalesce(F.col("channel_id").cast("string"), F.lit("none")))
        .withColumn("first_month", F.month("first_order_date").cast("double"))
        .withColumn("first_weekday", F.dayofweek("first_order_date").cast("double"))
        .withColumn("log_first_payment", F.log1p("first_payment"))
    )


def _feature_stages(categorical: list[str], numeric: list[str]) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical])
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features")
    return [*idx, enc, asm]


FIRST_ORDER_NUMERIC = ["log_first_payment", "first_month", "first_weekday"]


def churn_pipeline() -> Pipeline:
    """Logistic regression of 180-day churn (``label``) on first-order traits."""
    return Pipeline(
        stages=[*_feature_stages(["channel"], FIRST_ORDER_NUMERIC), LogisticRegression(maxIter=50, regParam=0.01)]
    )


def churn_propensity(features: DataFrame) -> DataFrame:
    """Fit churn on eligible persons; score persons not yet eligible with a churn probability."""
    train = features.where("eligible").withColumn("label", F.col("is_churned").cast("double"))
    model = churn_pipeline().fit(train)
    scored = model.transform(features.where(~F.col("eligible")))
    return scored.select(
        "user_key",
        "first_order_date",
        "channel_id",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def held_out_churn(features: DataFrame, folds: int = 5) -> DataFrame:
    """A churn prediction for every eligible person by a model trained without them.

    Persons are dealt into ``folds`` by a hash of their key; each fold is scored by a model of the others.
    While there is nobody to learn from, the prediction is one half.
    """
    eligible = features.where("eligible").withColumn("label", F.col("is_churned").cast("double"))
    eligible = eligible.withColumn("fold", F.pmod(F.xxhash64("user_key"), F.lit(folds)))
    scored = []
    for fold in range(folds):
        rest, own = eligible.where(F.col("fold") != fold), eligible.where(F.col("fold") == fold)
        if rest.isEmpty():
            scored.append(own.withColumn("predicted_churn", F.lit(0.5)))
        else:
            predicted = vector_to_array("probability")[1]
            scored.append(churn_pipeline().fit(rest).transform(own).withColumn("predicted_churn", predicted))
    columns = ("user_key", "first_order_date", "is_churned", "predicted_churn")
    return reduce(DataFrame.unionByName, (part.select(*columns) for part in scored))


def churn_prediction_quality(predictions: DataFrame) -> DataFrame:
    """Calibration and ranking quality of churn predictions per cohort month.

    ``auc`` is the share of pairs of a churned and a retained customer in which the churned one has the higher
    prediction, ties counting half. Customers with equal predictions are counted before they are ranked.
    """
    cohort = month_start("first_order_date").alias("cohort_month")
    ties = predictions.groupBy(cohort, "predicted_churn").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_churned").cast("long")).alias("churned")
    )
    below = Window.partitionBy("cohort_month").orderBy("predicted_churn").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.col("n") - F.col("churned")
    won = F.col("churned") * (F.coalesce(F.sum(stayed).over(below), F.lit(0)) + stayed / 2)
    months = ties.withColumn("won", won).groupBy("cohort_month").agg(
        F.sum("n").alias("customers"), F.sum("churned").alias("churned_customers"),
        F.sum(F.col("predicted_churn") * F.col("n")).alias("predicted"), F.sum("won").alias("won"),
    )
    observed, predicted = F.col("churned_customers") / F.col("customers"), F.col("predicted") / F.col("customers")
    pairs = F.col("churned_customers").cast("double") * (F.col("customers") - F.col("churned_customers"))
    return months.select(
        "cohort_month", "customers", "churned_customers", observed.alias("observed_churn_rate"),
        predicted.alias("mean_predicted_churn"), (predicted - observed).alias("calibration_gap"),
        F.try_divide("won", pairs).alias("auc"),
    ).orderBy("cohort_month")


def value_pipeline() -> Pipeline:
    """Linear regression of 180-day revenue (``label``) on first-order traits."""
    return Pipeline(
        stages=[*_feature_stages(["channel"], FIRST_ORDER_NUMERIC), LinearRegression(maxIter=50, regParam=0.1)]
    )


def early_value(features: DataFrame) -> DataFrame:
    """Fit 180-day revenue on eligible persons; predict it for persons not yet eligible."""
    revenue = F.coalesce(F.col("revenue_window"), F.lit(0)).cast("double")
    train = features.where("eligible").withColumn("label", revenue)
    model = value_pipeline().fit(train)
    scored = model.transform(features.where(~F.col("eligible")))
    return scored.select(
        "user_key",
        "first_order_date",
        "channel_id",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue_180d"),
    )


def churn_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of customers too recent to be judged, from eligible customers' first orders."""
    raw = RawTables(spark, tables_dir)
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    return churn_propensity(first_order_features(days, last_order_date(valid_orders(raw.shop_orders))))


def churn_propensity_model_evaluation(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """How well churn can be told from first orders: held-out ranking quality and calibration per cohort month.

    The prediction of each customer is stored as table ``churn_predictions``.
    """
    raw = RawTables(spark, tables_dir)
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    warehouse = warehouse or workspace(spark, "tables")
    # every fold reads the features again, so they are stored first
    features = first_order_features(days, last_order_date(valid_orders(raw.shop_orders)))
    features = replace_table(features.where("eligible"), "churn_features", warehouse)
    return churn_prediction_quality(replace_table(held_out_churn(features), "churn_predictions", warehouse))


def early_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted 180-day revenue of new customers, trained on eligible customers' revenue."""
    raw = RawTables(spark, tables_dir)
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    return early_value(first_order_features(days, last_order_date(valid_orders(raw.shop_orders))))


PATH_STAGES = ("session_start", "product_view", "add_to_cart", "checkout_start")


def session_paths(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Per session: which pre-purchase stages it has reached, how often, and for how long it has run.

    A session is open when it has no purchase and its last event is within ``idle_minutes`` of the latest
    event in the data; all others have ended. An open session is seen unfinished, so an ended one is cut
    at a random moment between its start and its end or purchase, and nothing later counts. Re-delivered
    events count once.
    """
    latest = events.select(F.max("stage_timestamp")).scalar()
    once = events.groupBy("event_id").agg(F.min(F.struct("session_id", "stage", "stage_timestamp")).alias("e")).select("e.*")
    bought_at = F.min(F.when(F.col("stage") == "purchase", F.col("stage_timestamp")))
    spans = once.groupBy("session_id").agg(
        F.min("stage_timestamp").alias("start"), F.max("stage_timestamp").alias("last"), bought_at.alias("bought_at")
    )
    bought = F.col("bought_at").isNotNull()
    seconds = F.timestamp_diff("SECOND", F.col("start"), F.coalesce("bought_at", "last"))
    share = F.pmod(F.xxhash64("session_id"), F.lit(1000)) / 1000.0
    spans = spans.select(
        F.col("session_id").alias("of"),
        "start",
        "bought_at",
        bought.alias("bought"),
        (~bought & (F.timestamp_diff("MINUTE", F.col("last"), latest) <= idle_minutes)).alias("open"),
        F.timestamp_add("SECOND", F.ceil(seconds * share).cast("int"), F.col("start")).alias("cut"),
    )
    before = (F.col("stage_timestamp") < F.col("bought_at")) | F.col("bought_at").isNull()
    seen = once.join(spans, F.col("session_id") == F.col("of")).where(
        before & (F.col("open") | (F.col("stage_timestamp") <= F.col("cut")))
    )
    aggs = []
    for s in PATH_STAGES:
        aggs.append(F.max((F.col("stage") == s).cast("double")).alias(f"reached_{s}"))
        aggs.append(F.log1p(F.count_if(F.col("stage") == s).cast("double")).alias(f"log_n_{s}"))
    minutes = F.timestamp_diff("SECOND", F.min("stage_timestamp"), F.max("stage_timestamp")).cast("double") / 60.0
    return seen.groupBy("session_id").agg(
        *aggs, F.first("bought").alias("bought"), F.first("open").alias("open"), F.log1p(minutes).alias("log_minutes")
    )


def session_pipeline() -> Pipeline:
    """Logistic regression of a session's purchase (``label``) on its pre-purchase stage path."""
    numeric = [f"reached_{s}" for s in PATH_STAGES] + [f"log_n_{s}" for s in PATH_STAGES] + ["log_minutes"]
    return Pipeline(
        stages=[VectorAssembler(inputCols=numeric, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.01)]
    )


def session_purchase_propensity(spark: SparkSession, tables_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Purchase probability of open sessions, learned from the stage paths of ended sessions."""
    paths = session_paths(RawTables(spark, tables_dir).web_events, idle_minutes)
    train = paths.where(~F.col("open")).withColumn("label", F.col("bought").cast("double"))
    model = session_pipeline().fit(train)
    scored = model.transform(paths.where("open"))
    return scored.select("session_id", vector_to_array("probability")[1].alias("purchase_probability"))


def segment_features(rfm: DataFrame) -> DataFrame:
    """Log recency, frequency and monetary value per person, ready for scaling."""
    return rfm.select(
        "user_key",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.col("monetary").cast("double")).alias("_m"),
    )


def segment_pipeline(k: int = 4) -> Pipeline:
    """Standardise the three log features, then k-means with ``k`` clusters."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, maxIter=40),
        ]
    )


def customer_segments(rfm: DataFrame, k: int = 4) -> DataFrame:
    """k-means segments on standardised log recency, frequency and monetary value."""
    feats = segment_features(rfm)
    model = segment_pipeline(k).fit(feats)
    return model.transform(feats).select(
        "user_key", "recency_days", "frequency", "monetary", F.col("prediction").cast("int").alias("segment")
    )


def customer_segments_kmeans(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Customer segments by recency, frequency and monetary value (k-means)."""
    raw = RawTables(spark, tables_dir)
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    as_of = last_order_date(valid_orders(raw.shop_orders))
    rfm = days.groupBy("user_key").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.sum("orders").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )
    return customer_segments(rfm, k)


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's expected orders and revenue in the coming year, and how such a forecast did a year ago."""
    raw = RawTables(spark, tables_dir)
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    horizon = valid_orders(raw.shop_orders).agg(F.max("order_date")).first()[0]
    return forecast.customer_value_forecast(days, horizon)
