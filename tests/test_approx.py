"""Bounded-error analyses stay inside their stated bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, tables
from shoplens import reports
from shoplens.operators import approx
from shoplens.plans import jobs

SF = "sf0.01"


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_sessions_per_stage_within_five_percent(spark, folder):
    est = {(r[0], r[1]): r[2] for r in reports.approx_sessions_per_stage(spark, tables(folder)).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(tables(folder)).execute(
        "SELECT stage, stage_order, count(DISTINCT session_id) FROM web_events GROUP BY 1, 2").fetchall()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert 0 <= est[k] and abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_buyers_by_state_month_within_bound(spark, folder):
    est = reports.approx_buyers_by_state_month(spark, tables(folder))
    from shoplens.plans.prepared import customer_persons, valid_orders
    from shoplens.sources.raw import RawTables
    from shoplens.functions import year_month

    raw = RawTables(spark, tables(folder))
    truth = (
        valid_orders(raw.shop_orders)
        .join(customer_persons(raw.shop_customers), "customer_id")
        .groupBy("customer_state", year_month("order_ts").alias("year_month"))
        .agg(F.count_distinct("user_key").alias("n"))
    )
    on = truth["customer_state"].eqNullSafe(est["customer_state"]) & (truth["year_month"] == est["year_month"])
    joined = truth.join(est, on, "full").collect()
    for r in joined:
        n, e = r["n"], r["buyers_estimate"]
        assert n is not None and e is not None
        assert abs(e - n) <= (1 if n < 20 else 0.05 * n)


def _rank_ok(values, v, q):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_order_value_quantiles_within_rank_bound(spark, folder):
    con = duck(tables(folder))
    vals = {}
    sql = (
        "WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn "
        "FROM shop_orders) WHERE rn = 1 AND order_status IS NOT NULL AND order_status NOT IN ('canceled','unavailable')), "
        "pay AS (SELECT order_id, sum(payment_value) p FROM (SELECT DISTINCT ON (order_id, payment_sequential) * "
        "FROM order_payments) GROUP BY 1) SELECT strftime(order_purchase_timestamp, '%Y-%m'), p FROM cur JOIN pay USING (order_id) WHERE p IS NOT NULL"
    )
    for ym, p in con.execute(sql).fetchall():
        vals.setdefault(ym, []).append(p)
    for r in reports.approx_order_value_quantiles_by_month(spark, tables(folder)).collect():
        v = vals[r["year_month"]]
        assert r["orders"] == len(v)
        assert _rank_ok(v, r["p50"], 0.5) and _rank_ok(v, r["p90"], 0.9)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_days_to_second_order_quartiles(spark, folder):
    days = [r[0] for r in reports.customer_value(spark, tables(folder)).where("days_to_second_order IS NOT NULL")
            .select("days_to_second_order").collect()]
    r = reports.approx_days_to_second_order_quantiles(spark, tables(folder)).first()
    assert r["customers"] == len(days)
    for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
        assert _rank_ok(days, v, q)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_top_products_cover_the_leaders(spark, folder):
    got = {r[0]: r[1] for r in reports.approx_top_products_by_units(spark, tables(folder)).collect()}
    sql = (
        "WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn "
        "FROM shop_orders) WHERE rn = 1 AND order_status IS NOT NULL AND order_status NOT IN ('canceled','unavailable')) "
        "SELECT product_id, count(*) FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines) JOIN cur USING (order_id) GROUP BY 1"
    )
    truth = dict(duck(tables(folder)).execute(sql).fetchall())
    n = sum(truth.values())
    assert len(got) <= 20
    twentieth = sorted(truth.values(), reverse=True)[19]
    for p, units in truth.items():
        if units > twentieth + 0.002 * n:
            assert p in got
    for p, e in got.items():
        assert abs(e - truth[p]) <= 0.001 * n


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_buyers_of_any_span(spark, folder, scratch_dir):
    bought = """
        SELECT customer_unique_id AS person, order_purchase_timestamp::DATE AS day
        FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
        JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) USING (customer_id)
        WHERE order_status NOT IN ('canceled', 'unavailable')"""
    months = f"""
        WITH bought AS ({bought}), months AS (
          SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m FROM bought)
        SELECT strftime(a.m, '%Y-%m'), strftime(b.m, '%Y-%m'), count(DISTINCT person)
        FROM months a JOIN months b ON a.m <= b.m LEFT JOIN bought ON day >= a.m AND day < b.m + INTERVAL 1 MONTH GROUP BY ALL"""
    want = {(first, last): n for first, last, n in duck(tables(folder)).execute(months).fetchall()}
    found = {(r[0], r[1]): r[2] for r in jobs.distinct_buyers_by_period(spark, tables(folder), scratch_dir).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[span] - n) <= max(1, 0.05 * n) for span, n in want.items())
    few = f"SELECT count(DISTINCT person) FROM ({bought}) WHERE day BETWEEN '2023-02-11' AND '2023-05-03'"
    exact = duck(tables(folder)).execute(few).fetchone()[0]
    estimate = approx.distinct_buyers_between(spark.table("daily_buyers"), "2023-02-11", "2023-05-03").first()[0]
    assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_months_without_buyers(spark):
    days = [("a", "2024-01-31"), ("b", "2024-04-01"), ("a", "2024-04-30")]
    orders = spark.createDataFrame(days, "user_key string, order_date string").withColumn("order_date", F.to_date("order_date"))
    found = approx.distinct_buyers_by_period(approx.daily_buyer_sketches(orders)).collect()
    assert {(r[0][-1], r[1][-1]): r[2] for r in found} == {
        ("1", "1"): 1, ("1", "2"): 1, ("1", "3"): 1, ("1", "4"): 2, ("2", "2"): 0, ("2", "3"): 0, ("2", "4"): 2,
        ("3", "3"): 0, ("3", "4"): 2, ("4", "4"): 2,
    }
