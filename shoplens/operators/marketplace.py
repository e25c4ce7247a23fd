"""Marketplace analyses: sellers, baskets, revenue reconciliation, reorder curves and storefront visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.common import EXCLUDED_STATUSES, rounded_ratio, valid_status, year_month
from shoplens.operators.retention import customer_history
from shoplens.plans.prepared import last_order_date

VISIT_GAP_MINUTES = 30


def _money(amount):
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def revenue_bridge_by_month(current: DataFrame, order_lines: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Steps from the item revenue of all orders to the payments of valid orders, per purchase month.

    ``current`` has each order's current state. Items of orders that are not valid are taken off,
    freight is added and valid orders without any payment are taken off; ``unexplained`` is what then
    still differs from the payments. Lines and payments of unknown orders count nowhere.
    """
    lines = (
        order_lines.select("order_id", "order_item_id", "price", "freight_value")
        .repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id")
        .agg(F.sum("price").alias("items"), F.sum("freight_value").alias("shipping"))
    )
    orders = current.join(lines, "order_id", "left").join(payment_totals, "order_id", "left")
    valid = valid_status()
    no_payment = valid & (F.coalesce("paid_rows", F.lit(0)) == 0)
    sums = orders.groupBy(year_month("order_purchase_timestamp").alias("year_month")).agg(
        _money("items").alias("item_revenue"),
        _money(F.when(~valid, F.col("items"))).alias("invalid_items"),
        _money(F.when(valid, F.col("shipping"))).alias("freight"),
        _money(F.when(no_payment, F.col("items") + F.col("shipping"))).alias("unpaid"),
        _money(F.when(valid, F.col("payment"))).alias("payment_revenue"),
    )
    explained = F.col("item_revenue") - F.col("invalid_items") + F.col("freight") - F.col("unpaid")
    return sums.withColumn("unexplained", (F.col("payment_revenue") - explained).cast("decimal(28,2)")).orderBy("year_month")


def seller_scorecard(current: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, revenue, cancellations and late handovers to the carrier per seller.

    A handover is late if it is after the earliest shipping limit of the seller's lines in the order.
    An order with several sellers counts for each of them.
    """
    shares = (
        order_lines.select("order_id", "order_item_id", "seller_id", "price", "shipping_limit_date")
        .repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id", "seller_id")
        .agg(F.sum("price").alias("price"), F.min("shipping_limit_date").alias("ship_by"))
    )
    valid = valid_status()
    handed_over = valid & F.col("order_delivered_carrier_date").isNotNull()
    return (
        shares.join(current, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count_if(valid).alias("orders"),
            _money(F.when(valid, F.col("price"))).alias("revenue"),
            F.count_if(F.col("order_status").isin(*EXCLUDED_STATUSES)).alias("canceled_orders"),
            F.count_if(handed_over).alias("handed_over_orders"),
            F.count_if(handed_over & (F.col("order_delivered_carrier_date") > F.col("ship_by"))).alias("late_orders"),
        )
        .withColumn("late_pct", rounded_ratio("late_orders", "handed_over_orders"))
    )


def products_bought_together(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Pairs of products in the same valid orders, and how much more often than chance (``lift``).

    An order holds a product once, however many units it has. Every pair is returned.
    """
    held = order_lines.select("order_id", "product_id").repartition("order_id").distinct()
    held = held.join(orders.select("order_id"), "order_id")
    total = held.select(F.count_distinct("order_id")).scalar()
    holders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (held.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        counts = holders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = pairs.join(counts, f"product_{side}")
    lift = (F.col("orders_together") * total).cast("double") / (F.col("orders_a") * F.col("orders_b")).cast("double")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def time_to_second_order_curve(days: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Share of customers still without a second order by days since the first, per first channel.

    A Kaplan-Meier estimate: customers without a second order are watched until ``horizon``, the latest
    date of all valid orders (by default that of ``days``), so recent customers are used too.
    """
    horizon = last_order_date(days) if horizon is None else horizon
    span = F.datediff(F.coalesce("second_order_date", horizon), "first_order_date")
    # one row per channel and day, so the windows below stay as small as the calendar
    ends = customer_history(days).groupBy("channel_id", span.alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("second_order_date").alias("second_orders")
    )
    later = Window.partitionBy("channel_id").orderBy(F.desc("days"))
    earlier = Window.partitionBy("channel_id").orderBy("days")
    curve = ends.withColumn("at_risk", F.sum("ended").over(later)).where("second_orders > 0")
    stayed = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(earlier)
    return curve.select("channel_id", "days", "at_risk", "second_orders", (100 * stayed).alias("pct_without_second_order"))


def sessionize_events(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits: stretches of a session's events without a pause of more than ``gap_minutes``.

    Events of one session within one slot of ``gap_minutes`` always share a visit, so pauses are looked
    for between slots. A session of any size has at most one row per slot in the window. A visit is
    open while the latest event of all is no more than ``gap_minutes`` after its end.
    """
    slot = F.window("stage_timestamp", f"{gap_minutes} minutes").start
    events = events.withColumn("slot", slot)
    slots = events.groupBy("session_id", "slot").agg(
        F.min("stage_timestamp").alias("first"), F.max("stage_timestamp").alias("last")
    )
    in_order = Window.partitionBy("session_id").orderBy("slot")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    before = F.lag("last").over(in_order)
    starts = F.when(before.isNull() | (F.col("first") > before + gap), 1).otherwise(0)
    visit_of = slots.withColumn("starts", starts).select(
        "session_id", "slot", F.sum("starts").over(in_order).alias("visit_no")
    )
    latest = slots.select(F.max("last")).scalar()
    return (
        events.join(visit_of, ["session_id", "slot"])
        .groupBy("session_id", "visit_no")
        .agg(
            F.min("channel_id").alias("channel_id"),
            F.min("stage_timestamp").alias("started_at"),
            F.max("stage_timestamp").alias("ended_at"),
            F.count_distinct("event_id").alias("events"),
            F.max("stage_order").alias("last_stage_order"),
            F.max(F.col("stage") == "purchase").alias("has_purchase"),
        )
        .withColumn("is_open", latest <= F.col("ended_at") + gap)
    )


def standardize_customer_cities(shop_customers: DataFrame) -> DataFrame:
    """Each stored spelling of a city with the city's standard name: its commonest spelling.

    Spellings of one state belong together if they differ only in case, accents or outer white space.
    Ties go to the first spelling in code-point order. Customers without a city are left out.
    """
    stored = (
        shop_customers.where("customer_city is not null")
        .select("customer_id", "customer_city", "customer_state")
        .distinct()
        .groupBy("customer_city", "customer_state")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    spelling = F.regexp_replace("customer_city", r"^\s+|\s+$", "")
    named = stored.withColumn("spelling", spelling).withColumn("city", F.collate("spelling", "UNICODE_CI_AI"))
    total = F.sum("customers").over(Window.partitionBy("customer_state", "city", "spelling"))
    first = F.min(F.struct(-F.col("total"), "spelling")).over(Window.partitionBy("customer_state", "city"))
    return named.withColumn("total", total).select(
        "customer_city", "customer_state", first["spelling"].alias("standard_city"), "customers"
    )
