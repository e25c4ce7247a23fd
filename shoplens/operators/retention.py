"""Customer retention, churn and early customer value.

Every function here starts from ``person_days`` (one row per person and order
day, see ``shoplens.plans.prepared``). A person's order sequence is therefore
read from at most one row per calendar day: the first and second order, the
next order after each order and the buying episodes all come from windows whose
partitions stay small even for a reseller account with a large share of all
orders. The per-person aggregates below reuse the window's hash partitioning
on ``user_key``, so they add no shuffle of their own.

Two churn definitions coexist on purpose:

* customer churn (``customer_retention``, ``churn_by_cohort``): an eligible
  customer made no second order within ``window_days`` of the first; customers
  whose first order is too recent to judge are left out (right-censored);
* order churn (``order_churn_summary``): any sale not followed by the same
  person's next sale within ``window_days``; nothing is censored, so the most
  recent months tend towards 100%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.common import month_start, ntile_from_rank, rounded_ratio, with_global_rank
from shoplens.plans.prepared import last_order_date

WINDOW_DAYS = 180


def customer_history(days: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """One row per person: first and second order, and orders and revenue in the first window.

    The window runs from the first order date to ``window_days`` later, both ends
    included, so the first order itself counts. A second order on the first day
    counts as the second order.
    """
    in_window = F.col("order_date") <= F.date_add("first_order_date", window_days)
    agg = days.groupBy("user_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.min_by("first_channel_id", "order_date").alias("channel_id"),
        F.min_by("orders", "order_date").alias("_first_day_orders"),
        F.min_by("next_date", "order_date").alias("_next_day"),
        F.sum(F.when(in_window, F.col("orders"))).alias("orders_window"),
        *(
            [F.sum(F.when(in_window, F.col("revenue"))).alias("revenue_window")]
            if "revenue" in days.columns
            else []
        ),
    )
    second = F.when(F.col("_first_day_orders") >= 2, F.col("first_order_date")).otherwise(F.col("_next_day"))
    repeat = F.when(second <= F.date_add("first_order_date", window_days), 1).otherwise(0).cast("int")
    kept = [c for c in agg.columns if c not in ("_first_day_orders", "_next_day")]
    return agg.select(
        *kept,
        second.alias("second_order_date"),
        repeat.alias("is_repeat"),
        (1 - repeat).cast("int").alias("is_churned"),
    )


def customer_retention(days: DataFrame, horizon: Column | None = None, window_days: int = WINDOW_DAYS) -> DataFrame:
    """First and second valid order and 180-day churn flags per eligible customer.

    ``horizon`` is the latest date of all valid orders (``last_order_date``), by default
    that of ``days``. A customer is eligible when the first order is at least
    ``window_days`` before it; later customers are left out even if they already reordered. ``channel_id`` is
    the channel of the first order (by date, then order id).
    """
    horizon = last_order_date(days) if horizon is None else horizon
    hist = customer_history(days, window_days)
    return hist.where(F.col("first_order_date") <= F.date_sub(horizon, window_days)).select(
        "user_key",
        "channel_id",
        "first_order_date",
        "second_order_date",
        F.col("is_churned").alias(f"is_churned_{window_days}d"),
        F.col("is_repeat").alias(f"is_repeat_{window_days}d"),
    )


def customer_value(days: DataFrame, horizon: Column | None = None, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Orders and revenue in each eligible customer's first ``window_days`` days.

    One row per ``customer_retention`` row. ``days_to_second_order`` is not
    capped; revenue with no payment left is 0.
    """
    horizon = last_order_date(days) if horizon is None else horizon
    hist = customer_history(days, window_days)
    return hist.where(F.col("first_order_date") <= F.date_sub(horizon, window_days)).select(
        "user_key",
        "channel_id",
        "first_order_date",
        month_start("first_order_date").alias("cohort_month"),
        "second_order_date",
        F.col("is_repeat").alias(f"is_repeat_{window_days}d"),
        F.col("is_churned").alias(f"is_churned_{window_days}d"),
        F.datediff("second_order_date", "first_order_date").alias("days_to_second_order"),
        F.col("orders_window").cast("bigint").alias(f"orders_{window_days}d"),
        F.coalesce(F.col("revenue_window"), F.lit(0)).cast("decimal(28,2)").alias(f"revenue_{window_days}d"),
    )


def _churn_counts(retention: DataFrame, keys: list, window_days: int) -> DataFrame:
    churn, repeat = f"is_churned_{window_days}d", f"is_repeat_{window_days}d"
    return (
        retention.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("eligible_customers"),
            F.sum(churn).cast("bigint").alias("churned_customers"),
            F.sum(repeat).cast("bigint").alias("repeat_customers"),
        )
        .withColumns(
            {
                "churn_rate_pct": rounded_ratio("churned_customers", "eligible_customers"),
                f"repeat_rate_{window_days}d_pct": rounded_ratio("repeat_customers", "eligible_customers"),
            }
        )
    )


def churn_by_cohort(retention: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Churn and repeat rates of eligible customers by month of first valid order."""
    out = _churn_counts(retention, [month_start("first_order_date").alias("cohort_month")], window_days)
    return out.orderBy("cohort_month")


def churn_by_cohort_and_channel(retention: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Churn and repeat rates by first-order month and acquisition channel (NULL is a group)."""
    keys = [month_start("first_order_date").alias("cohort_month"), F.col("channel_id")]
    out = _churn_counts(retention, keys, window_days)
    return out.orderBy("cohort_month", F.asc_nulls_last("channel_id"))


def repeat_rate_by_state(retention: DataFrame, dim_users: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """180-day repeat rate of eligible customers by home state (NULL is a group)."""
    repeat = f"is_repeat_{window_days}d"
    joined = retention.join(dim_users.select("user_key", "customer_state"), "user_key", "left")
    return (
        joined.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("eligible_customers"), F.sum(repeat).cast("bigint").alias("repeat_customers"))
        .withColumn("repeat_rate_pct", rounded_ratio("repeat_customers", "eligible_customers"))
        .orderBy(F.asc_nulls_last("customer_state"))
    )


def order_next_gap(orders: DataFrame, days: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Every valid order with the person's next valid order date, the gap and the churn flag.

    Orders are sequenced by date, then order id. An order that is not the last
    of its day is followed the same day (gap 0); the last one of a day is
    followed by the person's next order day.
    """
    d = days.select("user_key", "order_date", "last_order_id", "next_date")
    joined = orders.join(d, ["user_key", "order_date"])
    nxt = F.when(F.col("order_id") < F.col("last_order_id"), F.col("order_date")).otherwise(F.col("next_date"))
    gap = F.datediff(nxt, F.col("order_date"))
    return joined.select(
        "order_id",
        "user_key",
        "order_date",
        nxt.alias("next_order_date"),
        gap.alias("gap_days"),
        (nxt.isNull() | (gap > window_days)).alias("churned_after"),
        "channel_id",
    )


def order_churn_summary(days: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Monthly share of valid orders with no follow-up by the same person within the window.

    Only the last order of a person's day can be churned (earlier ones are
    followed the same day), so the counts come straight from ``person_days``.
    """
    churned = (
        F.when(F.col("next_date").isNull() | (F.datediff("next_date", "order_date") > window_days), 1)
        .otherwise(0)
    )
    return (
        days.groupBy(month_start("order_date").alias("cohort_month"))
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum(churned).cast("bigint").alias("churned_after"))
        .withColumn("churn_rate_pct", rounded_ratio("churned_after", "orders"))
        .orderBy("cohort_month")
    )


def order_churn_by_channel(next_gap: DataFrame) -> DataFrame:
    """Share of valid orders not followed by another within the window, per order channel."""
    return (
        next_gap.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("churned_after").alias("churned_after"))
        .withColumn("churn_rate_pct", rounded_ratio("churned_after", "orders"))
        .orderBy(F.asc_nulls_last("channel_id"))
    )


def cohort_retention_matrix(days: DataFrame) -> DataFrame:
    """Share of each first-order cohort active in each later month (no censoring)."""
    months = days.select("user_key", month_start("order_date").alias("active_month")).distinct()
    w = Window.partitionBy("user_key")
    months = months.withColumn("cohort_month", F.min("active_month").over(w)).withColumn(
        "months_since", F.months_between("active_month", "cohort_month").cast("int")
    )
    active = months.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        active.withColumn("cohort_size", size)
        .withColumn("retention_pct", rounded_ratio("active_customers", "cohort_size"))
        .select("cohort_month", "months_since", "cohort_size", "active_customers", "retention_pct")
        .orderBy("cohort_month", "months_since")
    )


def days_to_second_order_distribution(value: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Customers per bucket of days from first to second order (NULL: no second order)."""
    bucket = (F.floor(F.col("days_to_second_order") / bucket_days) * bucket_days).cast("int")
    counts = value.groupBy(bucket.alias("bucket_start_days")).agg(F.count(F.lit(1)).alias("customers"))
    # One row per bucket: the total over all buckets is a window on a tiny frame.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.withColumn("pct_of_eligible", rounded_ratio("customers", total)).orderBy(
        F.asc_nulls_last("bucket_start_days")
    )


def customer_lifecycle_episodes(days: DataFrame, gap_days: int = WINDOW_DAYS) -> DataFrame:
    """Split each person's valid orders into episodes separated by gaps over ``gap_days``."""
    starts = F.when(
        F.col("prev_date").isNull() | (F.datediff("order_date", "prev_date") > gap_days), 1
    ).otherwise(0)
    w = Window.partitionBy("user_key").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    numbered = days.withColumn("episode_no", F.sum(starts).over(w).cast("int"))
    return numbered.groupBy("user_key", "episode_no").agg(
        F.min("order_date").alias("start_date"),
        F.max("order_date").alias("end_date"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def new_vs_returning_revenue_by_month(days: DataFrame) -> DataFrame:
    """Monthly revenue split between persons' first valid orders and their repeat orders."""
    first_day = F.col("day_no") == 1
    parts = F.array(
        F.struct(
            F.lit("new").alias("customer_type"),
            F.when(first_day, 1).otherwise(0).cast("bigint").alias("n"),
            F.when(first_day, F.col("first_payment")).alias("rev"),
        ),
        F.struct(
            F.lit("returning").alias("customer_type"),
            (F.col("orders") - F.when(first_day, 1).otherwise(0)).cast("bigint").alias("n"),
            F.when(
                first_day,
                F.coalesce(F.col("revenue"), F.lit(0)) - F.coalesce(F.col("first_payment"), F.lit(0)),
            )
            .otherwise(F.col("revenue"))
            .alias("rev"),
        ),
    )
    rows = days.select("user_key", "order_date", F.explode(parts).alias("p")).where(F.col("p.n") > 0)
    return (
        rows.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), F.col("p.customer_type"))
        .agg(
            F.sum("p.n").cast("bigint").alias("orders"),
            F.count_distinct("user_key").alias("customers"),
            F.coalesce(F.sum("p.rev"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
        .orderBy("year_month", "customer_type")
    )


def customer_rfm_scores(days: DataFrame, as_of: Column | None = None, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per person with NTILE-style 1..5 scores.

    Scores are computed from global positions (``with_global_rank``), so the
    ranking runs over range partitions instead of a single-partition window.
    Higher scores are better: recent, frequent and high-spending persons score 5.
    Recency counts up to ``as_of``, by default the latest date of ``days``.
    """
    as_of = last_order_date(days) if as_of is None else as_of
    base = days.groupBy("user_key").agg(
        F.max("order_date").alias("_last"),
        F.sum("orders").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )
    base = base.select(
        "user_key", F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"), "frequency", "monetary"
    )
    total = base.count()
    ranked = with_global_rank(base, [F.desc("recency_days"), F.asc("user_key")], "_r")
    ranked = with_global_rank(ranked, [F.asc("frequency"), F.asc("user_key")], "_f")
    ranked = with_global_rank(ranked, [F.asc("monetary"), F.asc("user_key")], "_m")
    n = F.lit(total)
    return ranked.select(
        "user_key",
        "recency_days",
        "frequency",
        "monetary",
        ntile_from_rank("_r", n, buckets).alias("r_score"),
        ntile_from_rank("_f", n, buckets).alias("f_score"),
        ntile_from_rank("_m", n, buckets).alias("m_score"),
    )


def value_by_cohort_and_channel(value: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Repeat rate and mean first-window orders and revenue per cohort month and acquisition channel."""
    repeat, orders, revenue = f"is_repeat_{window_days}d", f"orders_{window_days}d", f"revenue_{window_days}d"
    out = value.groupBy("cohort_month", "channel_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(repeat).cast("bigint").alias("repeat_customers"),
        F.sum(orders).alias("_orders"),
        F.sum(revenue).alias("_revenue"),
    )
    return (
        out.withColumn("repeat_rate_pct", rounded_ratio("repeat_customers", "customers"))
        .withColumn(f"avg_orders_{window_days}d", rounded_ratio("_orders", "customers", scale=1))
        .withColumn(f"avg_revenue_{window_days}d", rounded_ratio("_revenue", "customers", scale=1))
        .drop("_orders", "_revenue")
        .orderBy("cohort_month", F.asc_nulls_last("channel_id"))
    )
