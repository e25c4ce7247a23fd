"""Forecast of each customer's orders and revenue in the coming year.

The forecast learns from all customers how likely a purchase is on a given day,
by the days since the last purchase and by how many purchases there were
before. Customers who have not bought for long hardly come back, while frequent
buyers do so within days, so these two traits say most about the year ahead.

Spark reduces the order history to counts per level, gap length and date: a
table bounded by the calendar, not by the number of customers. From these
counts the expected orders of a year are worked out day by day for every level
and idle time, and joined back to the customers.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR = 365
# Days of watching, and number of orders, that the average customer's figures count for next to a group's or person's own.
PRIOR_DAYS = 10
PRIOR_ORDERS = 5


def _level(purchase_days: str | Column) -> Column:
    """Buying level: 0 for one purchase day, 1 for two or three, 2 for four to seven, and so on."""
    return F.length(F.bin(purchase_days)) - 1


def purchase_gaps(days: DataFrame, dates: list[datetime.date]) -> DataFrame:
    """Per forecast date, level and gap: how many purchase days were followed by another one, or by none so far.

    ``days`` has one row per person and purchase day. Only days up to the forecast date count,
    and a next purchase after it is unknown to that forecast.
    """
    person = Window.partitionBy("user_key").orderBy("order_date")
    seen = days.withColumn("next_orders", F.lead("orders").over(person)).withColumn(
        "forecast_from", F.explode(F.array(*map(F.lit, dates)))
    ).where(F.col("order_date") <= F.col("forecast_from"))
    again = F.coalesce(F.col("next_date") <= F.col("forecast_from"), F.lit(False))
    until = F.when(again, F.col("next_date")).otherwise(F.col("forecast_from"))
    return seen.groupBy(
        "forecast_from", _level("day_no").alias("level"), F.datediff(until, "order_date").alias("gap"), again.alias("again")
    ).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum(F.when(again, F.col("next_orders")).otherwise(0)).alias("next_orders"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def daily_chances(gaps: pd.DataFrame, ages: int) -> np.ndarray:
    """Chance of a purchase per level and days since the last one, from the counts of one forecast date.

    Days are pooled in bands that widen with the time since the last purchase. A band's own
    counts are blended with the mean chance of the band before it and of the level below (the lowest level:
    of all customers). That fills in for the few very frequent buyers, who hardly ever wait long.
    """
    levels = gaps["level"].max() + 1
    bought, ended = np.zeros((levels, ages)), np.zeros((levels, ages))
    np.add.at(ended, (gaps["level"], gaps["gap"]), gaps["gaps"])
    again = gaps[gaps["again"]]
    np.add.at(bought, (again["level"], again["gap"]), again["gaps"])
    watched = ended[:, ::-1].cumsum(axis=1)[:, ::-1]  # customers whose gap lasted at least so long
    band = np.floor(2 * np.log2(np.maximum(np.arange(ages), 1))).astype(int)
    in_band = np.eye(band.max() + 1)[band]
    in_band[0] = 0  # the purchase day itself is no day of waiting
    bought, watched = bought @ in_band, watched @ in_band
    overall = pd.Series(bought.sum(axis=0)) / pd.Series(watched.sum(axis=0)).replace(0, np.nan)
    overall = overall.ffill().bfill().fillna(0).to_numpy()
    chances, below = np.zeros(bought.shape), overall
    for level in range(levels):
        before = below[0]
        for i in range(bought.shape[1]):
            likely = (before + below[i]) / 2
            before = chances[level, i] = (bought[level, i] + PRIOR_DAYS * likely) / (watched[level, i] + PRIOR_DAYS)
        below = chances[level]
    return chances[:, band]


def expected_orders(gaps: pd.DataFrame, horizon_days: int = YEAR) -> np.ndarray:
    """Orders expected within ``horizon_days``, per level and days since the last purchase."""
    longest = int(gaps["gap"].max())
    chance = daily_chances(gaps, longest + horizon_days + 2)[:, 1:]
    levels = len(chance)
    again = gaps[gaps["again"]].groupby("level")[["next_orders", "gaps"]].sum().reindex(range(levels), fill_value=0)
    orders_per_day = ((again["next_orders"] + 1) / (again["gaps"] + 1)).to_numpy(dtype=float)
    # A second purchase leads to level 1. Later ones keep their level: the few customers of the next may buy far more often.
    following = np.minimum(np.maximum(np.arange(levels), 1), levels - 1)
    expected = np.zeros((levels, chance.shape[1] + 1))
    for _ in range(horizon_days):
        after = expected[following, 0]
        expected[:, :-1] = chance * (orders_per_day + after)[:, None] + (1 - chance) * expected[:, 1:]
    return expected[:, : longest + 1]


def _forecast_table(gaps: pd.DataFrame) -> pd.DataFrame:
    """Expected orders per forecast date, level and idle days, with the average payment of an order."""
    tables = []
    for date, known in gaps.groupby("forecast_from"):
        expected = expected_orders(known)
        level, idle = np.indices(expected.shape)
        tables.append(pd.DataFrame({
            "forecast_from": date, "level": level.ravel(), "idle_days": idle.ravel(),
            "expected_orders": expected.ravel(), "average_payment": known["revenue"].sum() / known["orders"].sum(),
        }))
    return pd.concat(tables)


def customer_value_forecast(days: DataFrame, horizon: datetime.date | None) -> DataFrame:
    """Expected orders and revenue of every customer in the 365 days after ``horizon``, and after the day a year before it.

    ``days`` is the purchase history per person and day; ``horizon`` is the last day on which sales were
    seen (None if there were none: no rows). The earlier forecast knows nothing of the last year, so its
    rows carry what customers really bought then. Revenue is expected orders times the customer's average
    payment, which is drawn towards that of all customers when there are few orders.
    """
    dates = [] if horizon is None else [horizon - datetime.timedelta(days=YEAR), horizon]
    gaps = purchase_gaps(days, dates).toPandas() if dates else pd.DataFrame()
    columns = "forecast_from date, level int, idle_days int, expected_orders double, average_payment double"
    forecast = days.sparkSession.createDataFrame(_forecast_table(gaps) if len(gaps) else [], columns)

    from_dates = F.array(*map(F.lit, dates)).cast("array<date>")
    history = days.withColumn("forecast_from", F.explode(from_dates))
    known = F.col("order_date") <= F.col("forecast_from")
    later = ~known & (F.col("order_date") <= F.date_add("forecast_from", YEAR))
    persons = history.groupBy("forecast_from", "user_key").agg(
        F.sum(F.when(known, F.col("orders"))).alias("orders"),
        F.count(F.when(known, 1)).alias("purchase_days"),
        F.max(F.when(known, F.col("order_date"))).alias("last_order_date"),
        F.coalesce(F.sum(F.when(known, F.col("revenue"))), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum(F.when(later, F.col("orders"))), F.lit(0)).alias("actual_orders"),
        F.coalesce(F.sum(F.when(later, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("actual_revenue"),
    ).where("orders IS NOT NULL")
    persons = persons.withColumn("level", _level("purchase_days")).withColumn(
        "idle_days", F.datediff("forecast_from", "last_order_date")
    )
    payment = (F.col("revenue") + PRIOR_ORDERS * F.col("average_payment")) / (F.col("orders") + PRIOR_ORDERS)
    is_over = F.col("forecast_from") < F.lit(horizon)
    return persons.join(forecast, ["forecast_from", "level", "idle_days"]).select(
        "forecast_from",
        "user_key",
        "orders",
        "last_order_date",
        "expected_orders",
        F.greatest(F.col("expected_orders") * payment, F.lit(0.0)).alias("expected_revenue"),
        F.when(is_over, F.col("actual_orders")).alias("actual_orders"),
        F.when(is_over, F.col("actual_revenue")).alias("actual_revenue"),
    )
