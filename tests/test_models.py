"""Models: held-out accuracy of the session model, well-formed scores and segments."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import tables
from shoplens import reports
from shoplens.operators import models
from shoplens.sources.raw import RawTables

SF = "sf0.01"


def test_session_model_beats_chance_on_held_out_sessions(spark):
    paths = models.session_paths(RawTables(spark, tables(SF)).web_events).where(~F.col("open"))
    data = paths.withColumn("label", F.col("bought").cast("double"))
    train, test = data.randomSplit([0.8, 0.2], seed=11)
    model = models.session_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    assert auc > 0.8


def test_churn_scores_cover_recent_customers(spark):
    scored = models.churn_propensity_model(spark, tables(SF))
    assert scored.count() > 0
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_value_forecast_is_non_negative(spark):
    scored = models.early_value_forecast(spark, tables(SF))
    assert scored.count() > 0 and scored.where(F.col("predicted_revenue_180d") < 0).count() == 0


def test_segments_cover_every_customer(spark):
    seg = models.customer_segments_kmeans(spark, tables(SF), k=4)
    assert seg.select("segment").distinct().count() <= 4
    assert seg.count() == seg.select("user_key").distinct().count()


def _eligible_features(spark):
    from shoplens.plans.prepared import person_days, person_orders

    raw = RawTables(spark, tables(SF))
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    return models.first_order_features(days).where("eligible")


def test_value_forecast_beats_the_mean_on_held_out_customers(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    data = _eligible_features(spark).withColumn(
        "label", F.coalesce(F.col("revenue_window"), F.lit(0)).cast("double")
    )
    train, test = data.randomSplit([0.8, 0.2], seed=3)
    rmse = RegressionEvaluator(metricName="rmse").evaluate(models.value_pipeline().fit(train).transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    baseline = test.select(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < baseline


def test_churn_model_ranks_better_than_chance(spark):
    data = _eligible_features(spark).withColumn("label", F.col("is_churned").cast("double"))
    train, test = data.randomSplit([0.8, 0.2], seed=3)
    auc = BinaryClassificationEvaluator().evaluate(models.churn_pipeline().fit(train).transform(test))
    assert auc > 0.5


def test_segments_are_nearest_centres(spark):
    import numpy as np

    from shoplens.plans.prepared import person_days, person_orders

    raw = RawTables(spark, tables(SF))
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    rfm = days.groupBy("user_key").agg(
        F.max("order_date").alias("_last"), F.sum("orders").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("monetary"),
    ).select("user_key", F.datediff(F.lit(days.select(F.max("order_date")).scalar()), "_last").alias("recency_days"),
             "frequency", "monetary")
    feats = models.segment_features(rfm)
    model = models.segment_pipeline(4).fit(feats)
    centres = np.array(model.stages[-1].clusterCenters())
    rows = model.transform(feats).select("features", "prediction").collect()
    for r in rows:
        x = r["features"].toArray()
        assert int(np.argmin(((centres - x) ** 2).sum(axis=1))) == r["prediction"]


def test_churn_evaluation_covers_every_eligible_customer(spark, scratch_dir):
    quality = models.churn_propensity_model_evaluation(spark, tables("sf0.001"), scratch_dir).collect()
    cohorts = reports.churn_by_cohort(spark, tables("sf0.001")).collect()
    assert [row[:3] for row in quality] == [row[:3] for row in cohorts]
    scores = spark.table("churn_predictions").collect()
    for row in quality:
        own = [p for p in scores if p.first_order_date.replace(day=1) == row.cohort_month]
        mean = sum(p.predicted_churn for p in own) / len(own)
        assert row.mean_predicted_churn == pytest.approx(mean)
        assert row.calibration_gap == pytest.approx(mean - row.churned_customers / row.customers)
        pairs = [(p.predicted_churn > q.predicted_churn) + (p.predicted_churn == q.predicted_churn) / 2
                 for p in own for q in own if p.is_churned and not q.is_churned]
        assert row.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_churn_is_predicted_without_the_customer(spark):
    """Turning one customer's outcome round leaves that customer's own prediction as it was."""
    features = _eligible_features(spark)
    person = features.orderBy("user_key").first()["user_key"]
    turned = features.withColumn("is_churned", F.when(F.col("user_key") == person, 1 - F.col("is_churned")).otherwise(F.col("is_churned")))
    before, after = (
        models.held_out_churn(frame).where(F.col("user_key") == person).first()["predicted_churn"] for frame in (features, turned)
    )
    assert before == pytest.approx(after, abs=1e-9)
    assert models.held_out_churn(features.where(F.col("user_key") == person)).first()["predicted_churn"] == 0.5
