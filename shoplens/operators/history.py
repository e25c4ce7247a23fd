"""What was known at an earlier time: order backlogs per day, and return on ad spend as first reported.

Each stored state holds from when it was recorded until the next one of the same order or campaign day.
Instead of looking at every order again for every day or month, each state adds to the totals where it
begins and takes away where it ends; running sums over these few changes give all days or months at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.common import month_start, rounded_ratio, valid_status

# States in which nothing is left to do for an order.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def _states(rows: DataFrame, keys: Sequence[str], version: str, period: Column, columns: Sequence[str]) -> DataFrame:
    """The last state of each key in each period (day or month) with a change, ``since`` it and ``until`` the next."""
    last = rows.groupBy(*keys, period.alias("since")).agg(F.max_by(F.struct(*columns), version).alias("_s"))
    until = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    return last.select(*keys, "since", until.alias("until"), "_s.*")


def _totals(changes: DataFrame, group: str, measures: Sequence[str], last: Column, step: str) -> DataFrame:
    """Running totals of ``changes`` per ``group`` for every ``step`` from its first change to ``last``."""
    summed = changes.where(F.col("at") <= last).groupBy(group, "at").agg(*(F.sum(m).alias(m) for m in measures))
    order = Window.partitionBy(group).orderBy("at")
    running = summed.select(
        group, "at", F.lead("at").over(order).alias("next"), *(F.sum(m).over(order).alias(m) for m in measures)
    )
    every = F.expr(f"INTERVAL 1 {step}")
    end = F.coalesce((F.col("next") - every).cast("date"), last)
    return running.withColumn("at", F.explode(F.sequence("at", end, every))).drop("next")


def order_backlog_by_day(shop_orders: DataFrame, closed: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """Orders still under way at the end of each day, per status: how many, how many overdue, and their mean age.

    An order counts in the last state recorded by the end of the day; a NULL status is open and a group of
    its own. It is overdue after its estimated delivery date.
    """
    states = _states(
        shop_orders, ["order_id"], "updated_at", F.to_date("updated_at"),
        ["order_status", "order_purchase_timestamp", "order_estimated_delivery_date"],
    ).where(F.col("order_status").isNull() | ~F.col("order_status").isin(*closed))
    bought = F.unix_date(F.to_date("order_purchase_timestamp")).cast("long")
    late = F.greatest("since", F.date_add(F.to_date("order_estimated_delivery_date"), 1))
    is_late = F.col("until").isNull() | (late < F.col("until"))

    def change(at: Column, orders: int, overdue: int) -> Column:
        return F.struct(at.alias("at"), F.lit(orders).alias("open_orders"), F.lit(overdue).alias("overdue_orders"),
                        (bought * orders).alias("bought"))

    changes = F.array(
        change(F.col("since"), 1, 0), change(F.col("until"), -1, 0),
        change(F.when(is_late, late), 0, 1), change(F.when(is_late, F.col("until")), 0, -1),
    )
    last = shop_orders.select(F.max(F.to_date("updated_at"))).scalar()
    exploded = states.select("order_status", F.explode(changes).alias("c")).select("order_status", "c.*")
    days = _totals(exploded, "order_status", ["open_orders", "overdue_orders", "bought"], last, "DAY")
    age = F.unix_date("at") - F.col("bought") / F.col("open_orders")
    return days.where("open_orders > 0").select(
        F.col("at").alias("day"), "order_status", "open_orders", "overdue_orders", age.alias("mean_age_days")
    )


def _changes(states: DataFrame, starts: Column, amount: str, name: str) -> DataFrame:
    """Where each state enters and leaves the totals as reported (``then``) and by today's knowledge (``now``)."""
    start = F.greatest("since", starts)
    reported = F.col("until").isNull() | (start < F.col("until"))

    def change(at: Column, then: int, now: int) -> Column:
        sums = [
            F.struct(F.lit(sign).alias("rows"), F.when(F.col(amount).isNull(), 0).otherwise(sign).alias("amounts"),
                     (F.coalesce(F.col(amount), F.lit(0)) * sign).cast("decimal(28,2)").alias("sum"))
            for sign in (then, now)
        ]
        return F.struct(at.alias("at"), sums[0].alias("then"), sums[1].alias("now"))

    changes = F.array(
        change(F.when(reported, start), 1, 0), change(F.when(reported, F.col("until")), -1, 0),
        change(F.when(F.col("until").isNull(), starts), 0, 1),
    )
    parts = [(side, part) for side in ("then", "now") for part in ("rows", "amounts", "sum")]
    return states.select("channel_id", F.explode(changes).alias("c")).select(
        "channel_id", "c.at", *(F.col(f"c.{side}.{part}").alias(f"{name}_{part}_{side}") for side, part in parts)
    )


def return_on_ad_spend_as_reported(
    shop_orders: DataFrame, payment_totals: DataFrame, ad_spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return on ad spend per channel at each month's end, as known then and as known now.

    Both readings cover all orders purchased and all spend dated up to the end of the month. The reported
    one takes order states and spend reports recorded by then; payments carry no such time and always count
    in full. A reading without a valid order or without spend has no values.
    """
    orders = _states(
        shop_orders, ["order_id"], "updated_at", month_start("updated_at"),
        ["order_status", "channel_id", "order_purchase_timestamp"],
    ).where(valid_status() & F.col("channel_id").isNotNull())
    orders = orders.join(payment_totals.select("order_id", "payment"), "order_id", "left")
    reports = _states(
        ad_spend, ["spend_date", "campaign_id"], "reported_at", month_start("reported_at"), ["channel_id", "spend_amount"]
    )
    revenue = _changes(orders, month_start("order_purchase_timestamp"), "payment", "revenue")
    spend = _changes(reports, month_start("spend_date"), "spend_amount", "spend")
    measures = [name for name in (*revenue.columns, *spend.columns) if name not in ("channel_id", "at")]
    changes = revenue.unionByName(spend, allowMissingColumns=True).fillna(0, measures)
    last = F.greatest(
        shop_orders.select(F.max(month_start("order_purchase_timestamp"))).scalar(),
        ad_spend.select(F.max(month_start("spend_date"))).scalar(),
    )
    months = _totals(changes, "channel_id", measures, last, "MONTH")
    out = [F.date_format("at", "yyyy-MM").alias("year_month"), F.col("channel_name")]
    for side, label in (("then", "reported"), ("now", "now")):
        known = (F.col(f"revenue_rows_{side}") > 0) & (F.col(f"spend_rows_{side}") > 0)
        earned = F.when(known & (F.col(f"revenue_amounts_{side}") > 0), F.col(f"revenue_sum_{side}")).cast("decimal(28,2)")
        spent = F.when(known, F.col(f"spend_sum_{side}")).cast("decimal(28,2)")
        out += [earned.alias(f"revenue_{label}"), spent.alias(f"spend_{label}"),
                rounded_ratio(earned, spent, scale=1).alias(f"roas_{label}")]
    found = months.join(channels.select("channel_id", "channel_name"), "channel_id").select(*out)
    return found.where("spend_reported is not null or spend_now is not null").orderBy("year_month", "channel_name")
