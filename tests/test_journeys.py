"""Purchases lost by stage and abandoned carts: worked cases, and laws on the given tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import tables
from shoplens import reports
from shoplens.operators.journeys import purchase_chances, purchases_lost_by_stage, stage_steps
from shoplens.plans.star import build_fact_events
from shoplens.sources.raw import RawTables

SCHEMA = "event_id long, session_id string, stage string, stage_order int, stage_timestamp timestamp_ntz"


def _events(spark, paths):
    """Made-up sessions: one event every nine hours, so that paths run over several days."""
    start, rows = dt.datetime(2024, 1, 1), []
    for number, path in enumerate(paths):
        rows += [(len(rows) + i, f"s{number}", stage, 1, start + dt.timedelta(hours=9 * i)) for i, stage in enumerate(path)]
    return spark.createDataFrame(rows, SCHEMA)


def test_small_funnel(spark):
    paths = [["a", "b", "purchase", "a", "a"], ["a", "b"], ["a"], ["a", "b", "purchase"], ["b", "a", "b"], ["c"], ["purchase"]]
    found = {row.stage: row[1:] for row in purchases_lost_by_stage(_events(spark, paths)).collect()}
    # a: 5 visits, 4 go on to b, 1 leaves; b: 5 visits, 2 buy, 1 goes to a, 2 leave
    b = 0.4 / (1 - 0.2 * 0.8)
    assert found["a"] == pytest.approx((4, 1, 0.8 * b, 5 * (0.4 / 0.8) - (3.2 * b + b)))
    kept = (2 / 3) / (1 - 0.8 / 3)
    assert found["b"] == pytest.approx((1, 2, b, 4 * 0.8 * kept + kept - 4.2 * b))
    assert found["c"] == (1, 1, 0.0, None)


def test_stage_that_never_ends_without_leaving():
    chances = purchase_chances(np.array([[1.0, 0.0], [1.0, 0.0]]), np.array([0.0, 1.0]), np.array([0.0, 0.0]))
    assert chances.tolist() == [0.0, 0.5]


def test_no_events(spark):
    assert purchases_lost_by_stage(_events(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chances_explain_all_purchases(spark, folder):
    found = reports.purchases_lost_by_stage(spark, tables(folder)).collect()
    steps = stage_steps(build_fact_events(RawTables(spark, tables(folder)).web_events)).collect()
    bought = sum(row.steps for row in steps if row.next_stage == "purchase" and row.stage is not None)
    assert sum(row.starts * row.purchase_chance for row in found) == pytest.approx(bought)
    assert all(row.purchases_gained is None or row.purchases_gained >= -1e-9 for row in found)
