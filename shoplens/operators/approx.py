"""Bounded-error answers that stay cheap at very large scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) merged
map-side, so no exact distinct set is ever shuffled; quantiles use Greenwald-
Khanna summaries (``percentile_approx``), also merged partially. Relative
standard deviation and accuracy are parameters; the defaults keep the error
well inside 5% of the count and 1% of the rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.common import month_start, year_month

# Relative standard deviation of the distinct-count sketches (1%).
DEFAULT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most 1/accuracy of the rows.
DEFAULT_ACCURACY = 10_000
# Binary logarithm of the registers in a stored sketch.
SKETCH_LOG_SIZE = 14


def approx_sessions_per_stage(events: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct sessions reaching each stage; copies of an event change nothing."""
    return (
        events.groupBy("stage", "stage_order")
        .agg(F.approx_count_distinct("session_id", rsd).alias("sessions_estimate"))
        .orderBy("stage_order", "stage")
    )


def approx_buyers_by_state_month(orders: DataFrame, persons: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct buying persons per state of the order's customer row and month."""
    joined = orders.join(persons.select("customer_id", "user_key", "customer_state"), "customer_id")
    return (
        joined.groupBy("customer_state", year_month("order_ts").alias("year_month"))
        .agg(F.approx_count_distinct("user_key", rsd).alias("buyers_estimate"))
        .orderBy(F.asc_nulls_last("customer_state"), "year_month")
    )


def approx_order_value_quantiles_by_month(orders: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of valid-order payment per month."""
    paid = orders.where(F.col("payment").isNotNull())
    q = F.percentile_approx("payment", [0.5, 0.9], accuracy)
    return (
        paid.groupBy(year_month("order_ts").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "year_month",
            "orders",
            F.col("_q")[0].cast("decimal(28,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(28,2)").alias("p90"),
        )
        .orderBy("year_month")
    )


def approx_days_to_second_order_quantiles(value: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate quartiles of days from first to second order among repeat customers."""
    days = value.where(F.col("days_to_second_order").isNotNull())
    q = F.percentile_approx("days_to_second_order", [0.25, 0.5, 0.75], accuracy)
    return days.agg(F.count(F.lit(1)).alias("customers"), q.alias("_q")).select(
        "customers",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
    )


def top_products_by_units(lines: DataFrame, orders: DataFrame, top_n: int = 20) -> DataFrame:
    """Best-selling products by units in valid orders.

    Counting units per product is a partial hash aggregate: each task sends at
    most one row per product it saw, so even a very popular product is summed
    map-side and the counts are exact (well inside any approximation bound).
    The top ``top_n`` are taken with a bounded top-k, not a full sort.
    """
    valid_lines = lines.join(orders.select("order_id"), "order_id")
    units = valid_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("units_estimate"))
    return units.orderBy(F.desc("units_estimate"), F.asc("product_id")).limit(top_n)


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """One mergeable sketch of the distinct persons who bought, per order date: ``order_date, buyers``.

    ``orders`` has ``user_key, order_date``. The standard error of an estimate is under 1%, also after merging.
    """
    return orders.groupBy("order_date").agg(F.hll_sketch_agg("user_key", F.lit(SKETCH_LOG_SIZE)).alias("buyers"))


def distinct_buyers_between(sketches: DataFrame, first: str | Column, last: str | Column) -> DataFrame:
    """Estimated distinct buyers from ``first`` to ``last`` (both included), from daily sketches alone."""
    days = sketches.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return days.agg(F.coalesce(merged, F.lit(0)).alias("buyers_estimate"))


def distinct_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every span of whole months, from daily sketches alone.

    Days are merged to months first; the spans that begin in one month then grow month by month.
    """
    months = sketches.groupBy(month_start("order_date").alias("month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    step = F.expr("INTERVAL 1 MONTH")
    following = F.lead("month").over(Window.orderBy("month"))  # one row per month
    filled = months.withColumn("end", F.coalesce((following - step).cast("date"), F.col("month"))).select(
        F.explode(F.sequence("month", "end", step)).alias("to"), F.when(F.col("to") == F.col("month"), F.col("buyers")).alias("buyers")
    )
    first = months.select(F.min("month")).scalar()
    spans = filled.withColumn("from", F.explode(F.sequence(first, F.col("to"), step)))
    so_far = Window.partitionBy("from").orderBy("to").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        year_month("from").alias("from_month"), year_month("to").alias("to_month"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)), F.lit(0)).alias("buyers_estimate"),
    )
