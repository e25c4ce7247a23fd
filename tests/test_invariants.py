"""Laws between analyses and independence from input partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import tables
from helpers import rows_of, same_rows
from shoplens import reports

SF = "sf0.01"


def test_churned_plus_repeat_is_eligible(spark):
    bad = reports.churn_by_cohort(spark, tables(SF)).where(
        F.col("churned_customers") + F.col("repeat_customers") != F.col("eligible_customers")
    )
    assert bad.count() == 0


def test_value_rows_match_retention_and_orders_law(spark):
    value = reports.customer_value(spark, tables(SF))
    assert value.count() == reports.customer_retention(spark, tables(SF)).count()
    law = value.where((F.col("orders_180d") >= 2) != (F.col("is_repeat_180d") == 1))
    assert law.count() == 0


def test_cohort_counts_sum_over_channels(spark):
    by_channel = reports.churn_by_cohort_and_channel(spark, tables(SF)).groupBy("cohort_month").agg(
        F.sum("eligible_customers").alias("e"), F.sum("churned_customers").alias("c")
    )
    total = reports.churn_by_cohort(spark, tables(SF)).select(
        "cohort_month", F.col("eligible_customers").alias("e"), F.col("churned_customers").alias("c")
    )
    assert same_rows(rows_of(by_channel), rows_of(total))


def test_matrix_month_zero_is_whole_cohort(spark):
    m = reports.cohort_retention_matrix(spark, tables(SF))
    assert m.where((F.col("months_since") == 0) & (F.col("active_customers") != F.col("cohort_size"))).count() == 0


def test_streamed_funnel_equals_batch_funnel(spark):
    batch = reports.conversion_funnel(spark, tables(SF)).select("stage", "stage_order", "sessions_reached")
    from shoplens.streaming.events import streaming_funnel_counts

    assert same_rows(rows_of(streaming_funnel_counts(spark, tables(SF))), rows_of(batch))


def test_monthly_orders_agree_between_trend_and_order_churn(spark):
    # Holds when every valid order has a customer row, as in these tables.
    trend = reports.order_value_trend(spark, tables(SF)).select("year_month", "orders")
    churn = reports.order_churn_summary(spark, tables(SF)).select(
        F.date_format("cohort_month", "yyyy-MM").alias("year_month"), "orders"
    )
    assert same_rows(rows_of(trend), rows_of(churn))


def test_cohort_totals_equal_retention_rows(spark):
    eligible = reports.churn_by_cohort(spark, tables(SF)).agg(F.sum("eligible_customers")).first()[0]
    assert eligible == reports.customer_retention(spark, tables(SF)).count()


def test_episodes_cover_every_valid_order(spark):
    episodes = reports.customer_lifecycle_episodes(spark, tables(SF)).agg(F.sum("orders")).first()[0]
    assert episodes == reports.order_next_gap(spark, tables(SF)).count()


def test_new_orders_are_one_per_person(spark):
    new = reports.new_vs_returning_revenue_by_month(spark, tables(SF)).where("customer_type = 'new'")
    persons = reports.customer_rfm_scores(spark, tables(SF)).count()
    assert new.agg(F.sum("orders")).first()[0] == persons
