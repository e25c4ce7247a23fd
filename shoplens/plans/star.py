"""Star-schema preparation: raw landings → dimension and fact tables.

Each ``build_*`` function takes raw DataFrames and returns one table of the star
schema that the analyses (and a dashboard) read:

========================  ==========================================================
``dim_date``              one row per day from the first to the last order date
``dim_users``             one row per person: home state and first order time
``dim_products``          products with English category names
``dim_marketing_channel`` the channel lookup, unchanged
``fact_orders``           each order's current state, person, channel and payments
``fact_order_items``      each line of a known order with its person and price
``fact_channel_spend``    monthly spend per channel, restated reports replacing old
``fact_events``           session-stage events with re-deliveries removed
========================  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.common import date_key, year_month
from shoplens.plans.prepared import current_orders, customer_persons, order_payment_totals


def build_dim_date(shop_orders: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest order date, of any status.

    The span is one row from a global min/max; the exploded calendar is bounded
    by the number of days in the data, not by the order volume.
    """
    bounds = shop_orders.agg(
        F.to_date(F.min("order_purchase_timestamp")).alias("lo"),
        F.to_date(F.max("order_purchase_timestamp")).alias("hi"),
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return days.select(date_key("full_date").alias("date_key"), "full_date", year_month("full_date").alias("year_month"))


def build_dim_users(shop_orders: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """One row per person with their first order time and that order's stored state.

    A person's orders are reached through each order's ``customer_id``; orders
    without a customer row are ignored. The first order is the earliest
    purchase time, ties going to the smaller order id; its customer row gives
    ``customer_state`` (NULL stays NULL). Snapshot repeats do not change a
    minimum, so raw snapshot rows are aggregated directly with a partial
    aggregate.
    """
    persons = customer_persons(shop_customers)
    # One row per customer id (snapshot repeats collapse map-side), aggregated on the
    # same key the join below uses, so the two share one shuffle.
    per_customer = shop_orders.groupBy("customer_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).alias("_o")
    )
    joined = per_customer.join(persons, "customer_id")
    first = joined.groupBy("user_key").agg(
        F.min(F.struct("_o.order_purchase_timestamp", "_o.order_id", "customer_state")).alias("_f")
    )
    return first.select(
        "user_key",
        F.col("_f.customer_state").alias("customer_state"),
        F.col("_f.order_purchase_timestamp").alias("first_order_date"),
    )


def build_dim_products(catalog_products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with the English category name, or the original where the lookup has none."""
    names = category_names.select("category_name", "category_name_english")
    joined = catalog_products.join(
        names, catalog_products["product_category_name"] == names["category_name"], "left"
    )
    return joined.select(
        F.col("product_id").alias("product_key"),
        F.coalesce(F.col("category_name_english"), F.col("product_category_name")).alias("category_name"),
    )


def build_fact_orders(shop_orders: DataFrame, shop_customers: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Each order's current state with its person, channel, date key and total payments.

    Joining the payment totals on ``order_id`` reuses the partitioning of the
    current-state aggregate, which is also keyed by ``order_id``.
    """
    cur = current_orders(shop_orders, ["customer_id", "order_status", "order_purchase_timestamp", "channel_id"])
    pay = order_payment_totals(order_payments).select("order_id", F.col("payment").alias("total_payment_value"))
    persons = customer_persons(shop_customers).select("customer_id", "user_key")
    return (
        cur.join(pay, "order_id", "left")
        .join(persons, "customer_id", "left")
        .select(
            "order_id",
            "user_key",
            "channel_id",
            date_key("order_purchase_timestamp").alias("date_key"),
            "order_status",
            F.col("total_payment_value").cast("decimal(28,2)"),
        )
    )


def order_lines_once(order_lines: DataFrame) -> DataFrame:
    """Order lines with repeated ``(order_id, order_item_id)`` rows counted once.

    Partitioned on ``order_id`` so the joins to orders that follow reuse the shuffle.
    """
    return (
        order_lines.select("order_id", "order_item_id", "product_id", "price")
        .repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
    )


def build_fact_order_items(
    order_lines: DataFrame, shop_orders: DataFrame, shop_customers: DataFrame
) -> DataFrame:
    """Each line of a known order (any status) with its person, product and price."""
    # Partitioned on order_id like the lines, so the join to them needs no further shuffle.
    order_customer = shop_orders.select("order_id", "customer_id").repartition("order_id").distinct()
    persons = customer_persons(shop_customers).select("customer_id", "user_key")
    return (
        order_lines_once(order_lines)
        .join(order_customer, "order_id")
        .join(persons, "customer_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "user_key",
            F.col("product_id").alias("product_key"),
            "price",
        )
    )


def latest_spend_reports(ad_spend: DataFrame) -> DataFrame:
    """One row per ``(spend_date, campaign_id)``: the report with the greatest ``reported_at``.

    A NULL amount in the latest report stays NULL; an earlier amount does not
    fill it. The aggregate is order-independent, so merging reports in any
    batches and any order gives the same table.
    """
    latest = ad_spend.groupBy("spend_date", "campaign_id").agg(
        F.max_by(F.struct("channel_id", "spend_amount"), "reported_at").alias("_r"),
        F.max("reported_at").alias("reported_at"),
    )
    return latest.select(
        "spend_date", "campaign_id", "_r.channel_id", "_r.spend_amount", "reported_at"
    )


def build_fact_channel_spend(ad_spend: DataFrame) -> DataFrame:
    """Monthly spend per channel from the latest campaign reports; all-NULL months give 0."""
    return latest_spend_reports(ad_spend).groupBy("channel_id", year_month("spend_date").alias("year_month")).agg(
        F.coalesce(F.sum("spend_amount"), F.lit(0)).cast("decimal(28,2)").alias("spend_amount")
    )


def build_fact_events(web_events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery that landed first.

    Should an id repeat with other contents at the same time, the smallest row by its columns is kept.
    """
    columns = ["session_id", "channel_id", "stage", "stage_order", "stage_timestamp"]
    first = F.min(F.struct("ingested_at", *columns)).alias("first")
    return web_events.groupBy("event_id").agg(first).select("event_id", *(f"first.{name}" for name in columns))


def build_dim_marketing_channel(channels: DataFrame) -> DataFrame:
    """The channel lookup, unchanged."""
    return channels
