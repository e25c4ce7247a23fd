"""Ready-to-run analyses over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw Parquet
tables (``web_events.parquet``, ``shop_orders.parquet`` and so on) and returns
a lazy DataFrame. They wire the raw scans to the cleaning steps in
``shoplens.plans`` and the analyses in ``shoplens.operators``; use those
modules directly to run the same analyses on DataFrames from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import approx, funnel, history, journeys, marketing, marketplace, retention, sales
from shoplens.plans import star
from shoplens.plans.prepared import (
    current_orders,
    customer_persons,
    last_order_date,
    order_payment_totals,
    person_days,
    person_orders,
    valid_orders,
)
from shoplens.sources.quality import validate_raw_tables as _validate
from shoplens.sources.raw import RawTables


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def _days(raw: RawTables, with_payments: bool = True) -> DataFrame:
    pays = raw.order_payments if with_payments else None
    return person_days(person_orders(raw.shop_orders, raw.shop_customers, pays))


def _horizon(raw: RawTables) -> Column:
    return last_order_date(valid_orders(raw.shop_orders))


def _spend(raw: RawTables) -> DataFrame:
    return star.build_fact_channel_spend(raw.ad_spend)


# Funnel -------------------------------------------------------------------


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per stage, share of the first stage, stage-over-stage rate and drop-off."""
    return funnel.conversion_funnel(_raw(spark, tables_dir).web_events)


def funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end conversion per marketing channel."""
    raw = _raw(spark, tables_dir)
    return funnel.funnel_by_channel(raw.web_events, raw.channels)


def stage_transition_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes from the preceding row to each stage in sessions labelled converted."""
    return funnel.stage_transition_times(_raw(spark, tables_dir).web_events)


def funnel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching each stage per month of session start, as a share of that month's starts."""
    return funnel.funnel_by_month(_raw(spark, tables_dir).web_events)


def funnel_by_channel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, purchases and conversion per channel and month of session start."""
    raw = _raw(spark, tables_dir)
    return funnel.funnel_by_channel_month(raw.web_events, raw.channels)


def cart_abandonment_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a channel's cart sessions that never purchased on any channel."""
    raw = _raw(spark, tables_dir)
    return funnel.cart_abandonment_by_channel(raw.web_events, raw.channels)


def conversion_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session conversion by the hour (0-23) of the session's earliest event, as stored."""
    return funnel.conversion_by_hour_of_day(_raw(spark, tables_dir).web_events)


def session_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose converted label disagrees with whether they hold a purchase row."""
    return funnel.session_label_mismatch(_raw(spark, tables_dir).web_events)


def purchases_lost_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of purchase from each funnel stage, and purchases gained if no session left there."""
    return journeys.purchases_lost_by_stage(star.build_fact_events(_raw(spark, tables_dir).web_events))


# Marketing ----------------------------------------------------------------


def acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per newly acquired customer (CAC) by channel and month."""
    raw = _raw(spark, tables_dir)
    orders = current_orders(raw.shop_orders, ["customer_id", "order_purchase_timestamp", "channel_id"])
    owned = orders.join(customer_persons(raw.shop_customers), "customer_id").select(
        "user_key", F.to_date("order_purchase_timestamp").alias("order_date"), "channel_id"
    )
    return marketing.acquisition_cost(owned, _spend(raw), raw.channels)


def return_on_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time revenue over spend (ROAS) per channel, by the order's own channel."""
    raw = _raw(spark, tables_dir)
    orders = valid_orders(raw.shop_orders, raw.order_payments)
    return marketing.return_on_ad_spend(orders, _spend(raw), raw.channels)


def roas_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of valid orders placed in a month over that month's spend, per channel."""
    raw = _raw(spark, tables_dir)
    orders = valid_orders(raw.shop_orders, raw.order_payments)
    return marketing.roas_by_month(orders, _spend(raw), raw.channels)


def spend_per_session_by_channel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual spend per session next to the channel's listed cost per session."""
    raw = _raw(spark, tables_dir)
    return marketing.spend_per_session_by_channel_month(raw.web_events, _spend(raw), raw.channels)


def revenue_per_session_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time valid-order revenue per storefront session, per channel."""
    raw = _raw(spark, tables_dir)
    orders = valid_orders(raw.shop_orders, raw.order_payments)
    return marketing.revenue_per_session_by_channel(raw.web_events, orders, raw.channels)


def value_by_acquisition_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat rate and mean first-window orders and revenue by first-order channel (NULL a group)."""
    return marketing.value_by_acquisition_channel(customer_value(spark, tables_dir))


def cac_to_value_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time acquisition cost per acquired customer against their mean first-window revenue."""
    raw = _raw(spark, tables_dir)
    value = retention.customer_value(_days(raw), _horizon(raw))
    return marketing.cac_to_value_by_channel(value, _spend(raw), raw.channels)


def spend_share_vs_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's share of all ad spend against its share of valid-order revenue."""
    raw = _raw(spark, tables_dir)
    orders = valid_orders(raw.shop_orders, raw.order_payments)
    return marketing.spend_share_vs_revenue_share(orders, _spend(raw), raw.channels)


# Retention ----------------------------------------------------------------


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and second valid order and 180-day churn flags per eligible customer."""
    raw = _raw(spark, tables_dir)
    return retention.customer_retention(_days(raw, with_payments=False), _horizon(raw))


def churn_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn and repeat rates of eligible customers by month of first valid order."""
    return retention.churn_by_cohort(customer_retention(spark, tables_dir))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue in each eligible customer's first ``window_days`` days."""
    raw = _raw(spark, tables_dir)
    return retention.customer_value(_days(raw), _horizon(raw))


def order_churn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of valid orders with no follow-up by the same person within the window.

    Orders without a customer row count too; nothing can follow them.
    """
    raw = _raw(spark, tables_dir)
    orders = person_orders(raw.shop_orders, raw.shop_customers, keep_unowned=True)
    return retention.order_churn_summary(person_days(orders))


def order_next_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid order with the person's next valid order date, the gap and the churn flag."""
    raw = _raw(spark, tables_dir)
    orders = person_orders(raw.shop_orders, raw.shop_customers)
    gaps = retention.order_next_gap(orders, person_days(orders))
    return gaps.drop("channel_id")


def order_churn_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid orders not followed by another within the window, per order channel."""
    raw = _raw(spark, tables_dir)
    orders = person_orders(raw.shop_orders, raw.shop_customers)
    return retention.order_churn_by_channel(retention.order_next_gap(orders, person_days(orders)))


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-order cohort active in each later month (no censoring)."""
    return retention.cohort_retention_matrix(_days(_raw(spark, tables_dir), with_payments=False))


def churn_by_cohort_and_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn and repeat rates by first-order month and acquisition channel (NULL is a group)."""
    return retention.churn_by_cohort_and_channel(customer_retention(spark, tables_dir))


def repeat_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """180-day repeat rate of eligible customers by home state (NULL is a group)."""
    raw = _raw(spark, tables_dir)
    users = star.build_dim_users(raw.shop_orders, raw.shop_customers)
    return retention.repeat_rate_by_state(customer_retention(spark, tables_dir), users)


def days_to_second_order_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per bucket of days from first to second order (NULL: no second order)."""
    return retention.days_to_second_order_distribution(customer_value(spark, tables_dir))


def customer_lifecycle_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each person's valid orders into episodes separated by gaps over ``gap_days``."""
    return retention.customer_lifecycle_episodes(_days(_raw(spark, tables_dir)))


def new_vs_returning_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue split between persons' first valid orders and their repeat orders."""
    return retention.new_vs_returning_revenue_by_month(_days(_raw(spark, tables_dir)))


def value_by_cohort_and_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat rate and 180-day value per cohort month and acquisition channel."""
    return retention.value_by_cohort_and_channel(customer_value(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person with NTILE-style 1..5 scores."""
    raw = _raw(spark, tables_dir)
    return retention.customer_rfm_scores(_days(raw), _horizon(raw))


# Sales --------------------------------------------------------------------


def order_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly valid orders, revenue, average order value and its moving average."""
    raw = _raw(spark, tables_dir)
    return sales.order_value_trend(valid_orders(raw.shop_orders, raw.order_payments))


def running_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue (0 when NULL), its running total and change from the previous month present."""
    raw = _raw(spark, tables_dir)
    return sales.running_revenue_by_month(valid_orders(raw.shop_orders, raw.order_payments))


def order_value_trend_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly valid orders, revenue and AOV per state of the order's own customer row."""
    raw = _raw(spark, tables_dir)
    orders = valid_orders(raw.shop_orders, raw.order_payments)
    return sales.order_value_trend_by_state(orders, customer_persons(raw.shop_customers))


def payment_type_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid-order payment value by payment type and month."""
    raw = _raw(spark, tables_dir)
    return sales.payment_type_mix_by_month(valid_orders(raw.shop_orders), raw.order_payments)


def orders_without_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose payment rows are absent or all NULL."""
    raw = _raw(spark, tables_dir)
    cur = current_orders(raw.shop_orders, ["order_status"])
    return sales.orders_without_payments(cur, order_payment_totals(raw.order_payments))


def late_delivery_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delivered valid orders that arrived late, per customer state and month."""
    raw = _raw(spark, tables_dir)
    dates = ["order_delivered_customer_date", "order_estimated_delivery_date"]
    orders = valid_orders(raw.shop_orders, extra_columns=dates)
    return sales.late_delivery_rate_by_state(orders, customer_persons(raw.shop_customers))


def _state_category_revenue(raw: RawTables) -> DataFrame:
    items = star.build_fact_order_items(raw.order_lines, raw.shop_orders, raw.shop_customers)
    users = star.build_dim_users(raw.shop_orders, raw.shop_customers)
    products = star.build_dim_products(raw.catalog_products, raw.category_names)
    return sales.state_category_revenue(items, users, products)


def top_category_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling category per state, for the ``limit`` states with the highest such revenue."""
    return sales.top_category_by_state(_state_category_revenue(_raw(spark, tables_dir)))


def top_categories_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ``top_n`` categories within every state with rank and share of the state's revenue."""
    return sales.top_categories_per_state(_state_category_revenue(_raw(spark, tables_dir)))


def category_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item revenue, units and orders per product category and month, valid orders only."""
    raw = _raw(spark, tables_dir)
    lines = star.order_lines_once(raw.order_lines)
    products = star.build_dim_products(raw.catalog_products, raw.category_names)
    return sales.category_revenue_by_month(lines, valid_orders(raw.shop_orders), products)


# Marketplace --------------------------------------------------------------


def revenue_bridge_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps from the item revenue of all orders to the payments of valid orders, per month."""
    raw = _raw(spark, tables_dir)
    current = current_orders(raw.shop_orders, ["order_status", "order_purchase_timestamp"])
    return marketplace.revenue_bridge_by_month(current, raw.order_lines, order_payment_totals(raw.order_payments))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue, cancellations and late handovers to the carrier per seller."""
    raw = _raw(spark, tables_dir)
    current = current_orders(raw.shop_orders, ["order_status", "order_delivered_carrier_date"])
    return marketplace.seller_scorecard(current, raw.order_lines)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same valid orders, and how much more often than chance."""
    raw = _raw(spark, tables_dir)
    return marketplace.products_bought_together(valid_orders(raw.shop_orders), raw.order_lines)


def time_to_second_order_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers still without a second order by days since the first, per channel."""
    raw = _raw(spark, tables_dir)
    return marketplace.time_to_second_order_curve(_days(raw, with_payments=False), _horizon(raw))


def standardize_customer_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored spelling of a customer's city with the city's standard name."""
    return marketplace.standardize_customer_cities(_raw(spark, tables_dir).shop_customers)


# As known on past dates ---------------------------------------------------


def order_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders under way at the end of each day, per status, with overdue ones and their mean age."""
    return history.order_backlog_by_day(_raw(spark, tables_dir).shop_orders)


def return_on_ad_spend_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on ad spend at each month's end, as known then and as known now."""
    raw = _raw(spark, tables_dir)
    payments = order_payment_totals(raw.order_payments)
    return history.return_on_ad_spend_as_reported(raw.shop_orders, payments, raw.ad_spend, raw.channels)


# Approximate --------------------------------------------------------------


def approx_sessions_per_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions reaching each stage; copies of an event change nothing."""
    return approx.approx_sessions_per_stage(_raw(spark, tables_dir).web_events)


def approx_buyers_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying persons per state of the order's customer row and month."""
    raw = _raw(spark, tables_dir)
    return approx.approx_buyers_by_state_month(valid_orders(raw.shop_orders), customer_persons(raw.shop_customers))


def approx_order_value_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of valid-order payment per month."""
    raw = _raw(spark, tables_dir)
    return approx.approx_order_value_quantiles_by_month(valid_orders(raw.shop_orders, raw.order_payments))


def approx_days_to_second_order_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of days from first to second order among repeat customers."""
    return approx.approx_days_to_second_order_quantiles(customer_value(spark, tables_dir))


def approx_top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling products by units in valid orders (top 20)."""
    raw = _raw(spark, tables_dir)
    return approx.top_products_by_units(star.order_lines_once(raw.order_lines), valid_orders(raw.shop_orders))


# Star schema --------------------------------------------------------------


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day from the earliest to the latest order date, of any status."""
    return star.build_dim_date(_raw(spark, tables_dir).shop_orders)


def build_dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person with their first order time and that order's stored state."""
    raw = _raw(spark, tables_dir)
    return star.build_dim_users(raw.shop_orders, raw.shop_customers)


def build_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the English category name, or the original where the lookup has none."""
    raw = _raw(spark, tables_dir)
    return star.build_dim_products(raw.catalog_products, raw.category_names)


def build_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's current state with its person, channel, date key and total payments."""
    raw = _raw(spark, tables_dir)
    return star.build_fact_orders(raw.shop_orders, raw.shop_customers, raw.order_payments)


def build_fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of a known order (any status) with its person, product and price."""
    raw = _raw(spark, tables_dir)
    return star.build_fact_order_items(raw.order_lines, raw.shop_orders, raw.shop_customers)


def build_fact_channel_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per channel from the latest campaign reports; all-NULL months give 0."""
    return star.build_fact_channel_spend(_raw(spark, tables_dir).ad_spend)


def build_fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``event_id``; re-delivered copies (differing only in ``ingested_at``) count once."""
    return star.build_fact_events(_raw(spark, tables_dir).web_events)


def validate_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts for every raw table."""
    return _validate(_raw(spark, tables_dir))
