"""Plan shape: native operators only, pushed-down filters, pruned columns, no cartesian products."""

from __future__ import annotations

import pytest

from conftest import tables
from shoplens import reports

BATCH = [
    "conversion_funnel", "funnel_by_channel", "stage_transition_times", "funnel_by_month", "acquisition_cost",
    "return_on_ad_spend", "customer_retention", "churn_by_cohort", "customer_value", "order_churn_summary",
    "order_next_gap", "cohort_retention_matrix", "customer_lifecycle_episodes", "order_value_trend",
    "top_category_by_state", "top_categories_per_state", "category_revenue_by_month", "payment_type_mix_by_month",
    "spend_per_session_by_channel_month", "validate_raw_tables", "approx_sessions_per_stage",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_native_plan(spark, name):
    plan = _plan(getattr(reports, name)(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan, f"{name} uses {node}"


def test_prefix_filter_reaches_the_scan(spark):
    plan = _plan(reports.stage_transition_times(spark, tables("sf0.001")))
    assert "StringStartsWith(session_id,S-)" in plan


def test_unused_columns_are_not_read(spark):
    plan = _plan(reports.conversion_funnel(spark, tables("sf0.001")))
    assert "page_url" not in plan and "ingested_at" not in plan


def test_person_windows_run_on_day_rollups(spark):
    # The per-person window sorts (person, day) aggregates, not raw orders.
    plan = reports.customer_retention(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "count(1)" in plan
