"""Year-ahead forecast: totals come true on the held-out year, and later orders stay unknown."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from conftest import duck, tables
from helpers import rows_of, same_rows
from shoplens.operators import forecast, models

DAY = datetime.timedelta(days=1)
HISTORY = "user_key string, order_date date, orders bigint, revenue decimal(28,2)"


def _days(spark, rows):
    """Purchase days as the library prepares them, from (person, date, orders, revenue)."""
    spark.createDataFrame(rows, HISTORY).createOrReplaceTempView("purchases")
    return spark.sql(
        "SELECT *, row_number() OVER w AS day_no, lead(order_date) OVER w AS next_date FROM purchases "
        "WINDOW w AS (PARTITION BY user_key ORDER BY order_date)"
    )


def test_total_comes_close_to_the_held_out_year(spark):
    found = models.customer_value_forecast(spark, tables("sf0.1")).toPandas()
    past = found[found["actual_orders"].notna()]
    assert past["actual_orders"].sum() >= 500
    assert abs(past["expected_orders"].sum() / past["actual_orders"].sum() - 1) < 0.3
    assert past["expected_orders"].corr(past["actual_orders"].astype(float)) > 0.5
    assert (found[["expected_orders", "expected_revenue"]] >= 0).all().all()
    assert found.groupby("forecast_from").size().shape == (2,)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_and_actual_figures_equal_plain_sql(spark, folder):
    path = tables(folder)
    found = models.customer_value_forecast(spark, path).drop("expected_orders", "expected_revenue")
    want = duck(path).execute("""
        WITH v AS (
            SELECT order_id, max_by(customer_id, updated_at) AS customer_id,
                   max_by(order_purchase_timestamp, updated_at)::date AS d
            FROM shop_orders GROUP BY order_id
            HAVING arg_max_null(order_status, updated_at) NOT IN ('canceled', 'unavailable')),
        p AS (SELECT order_id, sum(payment_value) AS pay FROM (
                SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id),
        o AS (SELECT u.customer_unique_id AS user_key, v.d, p.pay FROM v
              JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) u USING (customer_id)
              LEFT JOIN p USING (order_id)),
        h AS (SELECT max(d) AS f, false AS over FROM v UNION ALL SELECT max(d) - 365, true FROM v)
        SELECT f, user_key, count(*) FILTER (d <= f), max(d) FILTER (d <= f),
               CASE WHEN over THEN count(*) FILTER (d > f) END,
               CASE WHEN over THEN coalesce(sum(pay) FILTER (d > f), 0) END
        FROM o, h GROUP BY f, over, user_key HAVING count(*) FILTER (d <= f) > 0""").fetchall()
    want = [(str(f), u, n, str(last), actual, None if paid is None else float(paid)) for f, u, n, last, actual, paid in want]
    assert same_rows(rows_of(found), want)


def test_steady_buyer_is_expected_to_go_on_and_later_orders_change_nothing(spark):
    start, horizon = datetime.date(2022, 1, 1), datetime.date(2023, 12, 31)
    steady = [("steady", start + 10 * n * DAY, 1, Decimal(20)) for n in range(73)]
    others = [(f"once {n}", start + 3 * n * DAY, 1, None) for n in range(200)]

    def earlier_forecast(rows):
        found = forecast.customer_value_forecast(_days(spark, rows), horizon).where("actual_orders IS NOT NULL")
        return {row["user_key"]: (row["expected_orders"], row["expected_revenue"]) for row in found.collect()}

    full = earlier_forecast(steady + others)
    assert 25 < full["steady"][0] < 45 and full["once 1"][0] < 1
    assert earlier_forecast([row for row in steady + others if row[1] <= horizon - 365 * DAY]) == full


def test_no_orders_give_no_forecast(spark):
    assert forecast.customer_value_forecast(_days(spark, []), None).count() == 0
    assert forecast.customer_value_forecast(_days(spark, []), datetime.date(2024, 1, 1)).count() == 0
