"""Cleaned intermediate DataFrames that several analyses share.

The raw tables are snapshots and landings with repeats; these functions turn
them into one row per business key:

* ``current_orders``: the latest snapshot of each order.
* ``customer_persons``: each order's customer id resolved to a person.
* ``order_payment_totals``: payments summed per order, repeated rows once.
* ``valid_orders`` / ``person_orders``: sales (current status is a sale).
* ``person_days``: a person's valid orders rolled up to one row per day.

``person_days`` is what keeps the per-person analyses skew-proof: the busiest
person (a reseller account holding a large share of all orders) still has at
most one row per calendar day, so windows over a person never grow with the
order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.common import EXCLUDED_STATUSES, valid_status

ORDER_STATE_COLUMNS = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "channel_id",
    "updated_at",
)


def current_orders(shop_orders: DataFrame, columns: Sequence[str] = ORDER_STATE_COLUMNS) -> DataFrame:
    """One row per ``order_id``: the snapshot with the greatest ``updated_at``.

    Rows tied on ``updated_at`` are exact copies, so any of them may win. Only
    ``columns`` are carried through the shuffle, and the aggregate runs partially
    before the shuffle, so repeated snapshots collapse map-side.
    """
    cols = [c for c in columns if c not in ("order_id", "updated_at")]
    latest = F.max_by(F.struct(*cols), "updated_at") if cols else None
    aggs = [F.max("updated_at").alias("updated_at")]
    if latest is not None:
        aggs.append(latest.alias("_s"))
    out = shop_orders.groupBy("order_id").agg(*aggs)
    keep = ["order_id"] + [f"_s.{c}" for c in cols]
    if "updated_at" in columns:
        keep.append("updated_at")
    return out.select(*keep)


def customer_persons(shop_customers: DataFrame) -> DataFrame:
    """``customer_id`` → person (``user_key``) and the state stored on that row.

    Rows repeating a ``customer_id`` are copies; a plain distinct removes them
    without a per-key buffer. Partitioning on ``customer_id`` first lets the
    distinct and the joins on ``customer_id`` that follow share one shuffle.
    """
    return (
        shop_customers.select("customer_id", F.col("customer_unique_id").alias("user_key"), "customer_state")
        .repartition("customer_id")
        .distinct()
    )


def order_payment_totals(order_payments: DataFrame) -> DataFrame:
    """Per order: summed ``payment_value`` (NULLs skipped, NULL if none) and row counts.

    Rows equal in ``(order_id, payment_sequential)`` are copies and count once.
    Repartitioning on ``order_id`` first lets both aggregates share one shuffle.
    """
    distinct_rows = (
        order_payments.select("order_id", "payment_sequential", "payment_value")
        .repartition("order_id")
        .dropDuplicates(["order_id", "payment_sequential"])
    )
    return distinct_rows.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.count("payment_value").alias("paid_rows"),
    )


def valid_orders(
    shop_orders: DataFrame,
    order_payments: DataFrame | None = None,
    excluded_statuses: Sequence[str] = EXCLUDED_STATUSES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Orders whose current status is a sale, with order date and month.

    Columns: ``order_id, customer_id, channel_id, order_ts, order_date`` plus
    ``payment`` when payments are given, plus ``extra_columns`` of the current row.
    """
    wanted = ["customer_id", "order_status", "order_purchase_timestamp", "channel_id", *extra_columns]
    cur = current_orders(shop_orders, list(dict.fromkeys(wanted)))
    cur = cur.where(valid_status("order_status", excluded_statuses))
    out = cur.select(
        "order_id",
        "customer_id",
        "channel_id",
        F.col("order_purchase_timestamp").alias("order_ts"),
        F.to_date("order_purchase_timestamp").alias("order_date"),
        *[c for c in extra_columns if c not in ("channel_id", "customer_id")],
    )
    if order_payments is not None:
        pay = order_payment_totals(order_payments).select("order_id", "payment")
        out = out.join(pay, "order_id", "left")
    return out


def person_orders(
    shop_orders: DataFrame,
    shop_customers: DataFrame,
    order_payments: DataFrame | None = None,
    excluded_statuses: Sequence[str] = EXCLUDED_STATUSES,
    keep_unowned: bool = False,
) -> DataFrame:
    """Valid orders with their person (``user_key``).

    Orders without a customer row are dropped. With ``keep_unowned`` each of them stays instead, as the
    only order of a person of its own: nobody is known who could order again.
    """
    orders = valid_orders(shop_orders, order_payments, excluded_statuses)
    persons = customer_persons(shop_customers).select("customer_id", "user_key")
    if not keep_unowned:
        return orders.join(persons, "customer_id")
    own = F.concat(F.lit("order "), F.col("order_id"))
    return orders.join(persons, "customer_id", "left").withColumn("user_key", F.coalesce("user_key", own))


def last_order_date(orders: DataFrame) -> Column:
    """The latest ``order_date`` of ``orders`` as a scalar: up to then customers could be watched.

    Take it from all valid orders. Those without a customer row show that the shop was still selling, too.
    """
    return orders.select(F.max("order_date")).scalar()


def person_days(orders: DataFrame) -> DataFrame:
    """Roll a person's valid orders up to one row per ``(user_key, order_date)``.

    Within a day, orders are sequenced by ``order_id``. Adds the day's rank in
    the person's history and the previous and next order dates, computed by a
    window whose partitions hold at most one row per calendar day.
    """
    has_payment = "payment" in orders.columns
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        F.min_by("channel_id", "order_id").alias("first_channel_id"),
    ]
    if has_payment:
        aggs += [
            F.sum("payment").alias("revenue"),
            F.min_by("payment", "order_id").alias("first_payment"),
        ]
    days = orders.groupBy("user_key", "order_date").agg(*aggs)
    w = Window.partitionBy("user_key").orderBy("order_date")
    return days.withColumns(
        {
            "day_no": F.row_number().over(w),
            "prev_date": F.lag("order_date").over(w),
            "next_date": F.lead("order_date").over(w),
            "first_order_date": F.first("order_date").over(w),
        }
    )
