"""Valid orders without a customer row move the horizon and count as churned, in reports and SQL alike."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import tables
from helpers import rows_of, same_rows
from shoplens import reports
from shoplens.plans import jobs
from shoplens.sources.raw import RAW_SCHEMAS

AFFECTED = (
    "customer_retention", "churn_by_cohort", "churn_by_cohort_and_channel", "repeat_rate_by_state", "customer_value",
    "value_by_acquisition_channel", "cac_to_value_by_channel", "days_to_second_order_distribution",
    "time_to_second_order_curve", "refresh_customer_value_table", "value_by_cohort_and_channel", "customer_rfm_scores",
    "order_churn_summary", "export_churn_summary_csv",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest tables with two made-up orders of unknown customers, one long after all others."""
    target = str(tmp_path_factory.mktemp("unowned"))
    for name, schema in RAW_SCHEMAS.items():
        table = spark.read.schema(schema).parquet(f"{tables('sf0.001')}/{name}.parquet")
        if name == "shop_orders":
            days = [dt.datetime(2023, 3, 5, 12), dt.datetime(2026, 3, 5, 12)]
            extra = [(f"{i:032x}", f"nobody {i}", "delivered", day, None, None, None, day, 1, day) for i, day in enumerate(days)]
            table = table.unionByName(spark.createDataFrame(extra, schema))
        table.coalesce(1).write.parquet(f"{target}/{name}.parquet")
    return target


def test_everyone_is_eligible_and_every_order_counts(spark, folder):
    churn = {row.cohort_month.strftime("%Y-%m"): row.orders for row in reports.order_churn_summary(spark, folder).collect()}
    assert churn == {row.year_month: row.orders for row in reports.order_value_trend(spark, folder).collect()}
    buyers = reports.cohort_retention_matrix(spark, folder).where("months_since = 0").agg({"active_customers": "sum"}).first()[0]
    assert reports.customer_retention(spark, folder).count() == buyers


def test_stored_star_schema_has_the_same_horizon(spark, folder, scratch_dir):
    jobs.build_star_schema(spark, folder, scratch_dir)
    stored = jobs.star_reports(spark)["customer_retention"]
    assert same_rows(rows_of(stored), rows_of(reports.customer_retention(spark, folder)))
