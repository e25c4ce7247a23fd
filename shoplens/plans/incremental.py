"""Keep the stored fact tables up to date from newly landed rows.

Rebuilding the star schema reads and writes everything for every load. Here a
load looks at the rows that landed since the last one, works out which orders,
months of spend and events they touch, builds only those facts anew with the
star schema's own functions, and merges them into tables stored by month.

The raw tables stay the source of truth: a touched order is built from all of
its snapshots, so the order in which snapshots land does not matter, and
repeating a load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.common import year_month
from shoplens.plans import star
from shoplens.plans.prepared import current_orders
from shoplens.session import workspace
from shoplens.sources.monthly import MONTH, create_monthly, merge_monthly
from shoplens.sources.raw import RawTables

# Table → (columns that identify a row, columns that say which stored rows a load replaces).
FACT_KEYS = {
    "fact_orders": (["order_id"], ["order_id"]),
    "fact_order_items": (["order_id", "order_item_id"], ["order_id"]),
    "fact_channel_spend": (["channel_id", MONTH], [MONTH]),
    "fact_events": (["event_id"], ["event_id"]),
}


def monthly_facts(
    orders: DataFrame, customers: DataFrame, lines: DataFrame, payments: DataFrame, spend: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """The four fact tables from the given raw rows, each with the ``year_month`` it is stored under.

    Orders and their lines belong to the month of purchase, spend to the month it was spent in,
    and events to the month they happened in.
    """
    purchased = current_orders(orders, ["order_purchase_timestamp"])
    purchased = purchased.select("order_id", year_month("order_purchase_timestamp").alias(MONTH))
    return {
        "fact_orders": star.build_fact_orders(orders, customers, payments).join(purchased, "order_id"),
        "fact_order_items": star.build_fact_order_items(lines, orders, customers).join(purchased, "order_id"),
        "fact_channel_spend": star.build_fact_channel_spend(spend),
        "fact_events": star.build_fact_events(events).withColumn(MONTH, year_month("stage_timestamp")),
    }


def load_facts(raw: RawTables, warehouse: str, before) -> None:
    """First load: store the facts of all rows that landed before the timestamp column ``before``."""
    facts = monthly_facts(
        raw.shop_orders.where(F.col("updated_at") < before),
        raw.shop_customers,
        raw.order_lines,
        raw.order_payments,
        raw.ad_spend.where(F.col("reported_at") < before),
        raw.web_events.where(F.col("ingested_at") < before),
    )
    for name, rows in facts.items():
        create_monthly(rows, name, warehouse)


def add_landed_rows(raw: RawTables, warehouse: str, since) -> dict[str, dict[str, tuple[int, int]]]:
    """Later load: merge what landed at or after ``since`` into the stored facts.

    Returns table → month → (rows inserted, rows updated) for the months that were rewritten.
    An event that is already stored never changes, whatever a later delivery says.
    """
    touched = raw.shop_orders.where(F.col("updated_at") >= since).select("order_id").distinct()
    restated = raw.ad_spend.where(F.col("reported_at") >= since).select(year_month("spend_date").alias(MONTH)).distinct()
    spend = raw.ad_spend.withColumn(MONTH, year_month("spend_date")).join(restated, MONTH, "left_semi").drop(MONTH)
    known = raw.spark.table("fact_events").select("event_id")
    facts = monthly_facts(
        raw.shop_orders.join(touched, "order_id", "left_semi"),
        raw.shop_customers,
        raw.order_lines.join(touched, "order_id", "left_semi"),
        raw.order_payments.join(touched, "order_id", "left_semi"),
        spend,
        raw.web_events.where(F.col("ingested_at") >= since).join(known, "event_id", "left_anti"),
    )
    return {name: merge_monthly(rows, name, warehouse, *FACT_KEYS[name]) for name, rows in facts.items()}


def load_report(spark: SparkSession, changes: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """One row per fact table and stored month: rows the load inserted, updated and left unchanged."""
    report = []
    for name, months in changes.items():
        for month, stored in spark.table(name).groupBy(MONTH).count().collect():
            inserted, updated = months.get(month, (0, 0))
            report.append((name, month, inserted, updated, stored - inserted - updated))
    columns = "table_name string, year_month string, inserted bigint, updated bigint, unchanged bigint"
    return spark.createDataFrame(report, columns)


def update_star_schema(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the facts as they stood when the latest month of orders began, add all later rows, and report the changes."""
    raw = RawTables(spark, tables_dir)
    wh = warehouse or workspace(spark, "tables")
    month_start = F.date_trunc("month", F.max("order_purchase_timestamp")).cast("timestamp_ntz")
    cut_off = F.lit(raw.shop_orders.agg(month_start).first()[0]).cast("timestamp_ntz")
    load_facts(raw, wh, cut_off)
    return load_report(spark, add_landed_rows(raw, wh, cut_off))
