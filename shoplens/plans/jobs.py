"""Table-maintenance jobs: build and store the star schema and the dashboard reports.

Every job writes through ``replace_table`` (new version first, then an atomic
switch), so a rerun replaces and never appends, and readers see either the old
or the new version. The upsert jobs (order snapshots, ad-spend reports) keep
"latest wins" tables whose result does not depend on how the input is split
into batches or in what order the batches arrive: merging is a ``max_by`` over
the new batch and the stored rows with its keys, which is commutative and
idempotent, so replaying a batch changes nothing. These tables are stored by
month, and a merge writes only the months it changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import reports
from shoplens.functions.common import valid_status, year_month
from shoplens.operators import approx, funnel, marketing, marketplace, retention, sales
from shoplens.plans import star
from shoplens.plans.prepared import last_order_date, person_days, person_orders, valid_orders
from shoplens.session import workspace
from shoplens.sources.monthly import MONTH, create_monthly, is_monthly, merge_monthly
from shoplens.sources.quality import checked_lookup
from shoplens.sources.raw import RAW_SCHEMAS, RawTables, read_table
from shoplens.sources.sinks import export_csv, read_csv, replace_table

ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)


RETENTION_COLUMNS = (
    "user_key",
    "channel_id",
    "first_order_date",
    "second_order_date",
    "is_churned_180d",
    "is_repeat_180d",
)


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or workspace(spark, "tables")


def _row_counts(spark: SparkSession, names: Sequence[str], label: str) -> DataFrame:
    """``(label, row_count)`` of stored tables; one small count per table."""
    rows = [(n, spark.table(n).count()) for n in names]
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def build_star_schema(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Check the raw tables, then build and store the eight star-schema tables."""
    raw = RawTables(spark, tables_dir)
    raw.check_all()
    wh = _warehouse(spark, warehouse)
    builds: dict[str, Callable[[], DataFrame]] = {
        "dim_date": lambda: star.build_dim_date(raw.shop_orders),
        "dim_users": lambda: star.build_dim_users(raw.shop_orders, raw.shop_customers),
        "dim_products": lambda: star.build_dim_products(raw.catalog_products, raw.category_names),
        "dim_marketing_channel": lambda: star.build_dim_marketing_channel(raw.channels),
        "fact_orders": lambda: star.build_fact_orders(raw.shop_orders, raw.shop_customers, raw.order_payments),
        "fact_order_items": lambda: star.build_fact_order_items(
            raw.order_lines, raw.shop_orders, raw.shop_customers
        ),
        "fact_channel_spend": lambda: star.build_fact_channel_spend(raw.ad_spend),
        "fact_events": lambda: star.build_fact_events(raw.web_events),
    }
    for name, build in builds.items():
        replace_table(build(), name, wh)
    return _row_counts(spark, list(builds), "table_name")


def refresh_customer_value_table(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the 180-day customer value table, and the retention table with the same customers from it."""
    raw = RawTables(spark, tables_dir)
    wh = _warehouse(spark, warehouse)
    days = person_days(person_orders(raw.shop_orders, raw.shop_customers, raw.order_payments))
    value = replace_table(retention.customer_value(days, last_order_date(valid_orders(raw.shop_orders))), "fact_customer_value_180d", wh)
    replace_table(value.select(*RETENTION_COLUMNS), "fact_customer_retention", wh)
    return value


def export_churn_summary_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the monthly order churn summary as one CSV report and read it back."""
    target = path or f"{workspace(spark, 'exports')}/churn_summary"
    summary = reports.order_churn_summary(spark, tables_dir)
    export_csv(summary, target, ["cohort_month"])
    schema = "cohort_month date, orders bigint, churned_after bigint, churn_rate_pct decimal(18,2)"
    return spark.read.schema(schema).option("header", True).csv(target)


DASHBOARD_REPORTS = (
    "conversion_funnel",
    "funnel_by_channel",
    "stage_transition_times",
    "acquisition_cost",
    "return_on_ad_spend",
    "order_value_trend",
    "churn_by_cohort",
    "top_category_by_state",
    "customer_retention",
)


def refresh_dashboard_reports(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the nine dashboard analyses and store each under its own name.

    Reports with a row per month, channel or state are written as one file, so that they
    keep their order when read back. The retention table has a row per customer and is
    written in parallel.
    """
    wh = _warehouse(spark, warehouse)
    for name in DASHBOARD_REPORTS:
        sorted_report = name != "customer_retention"
        replace_table(getattr(reports, name)(spark, tables_dir), name, wh, single_file=sorted_report)
    return _row_counts(spark, DASHBOARD_REPORTS, "report_name")


REPORT_KEYS = {
    "conversion_funnel": ("stage",),
    "funnel_by_channel": ("channel_name",),
    "stage_transition_times": ("stage",),
    "acquisition_cost": ("channel_name", "year_month"),
    "return_on_ad_spend": ("channel_name",),
    "order_value_trend": ("year_month",),
    "churn_by_cohort": ("cohort_month",),
    "top_category_by_state": ("customer_state",),
    "customer_retention": ("user_key",),
}


def star_reports(spark: SparkSession) -> dict[str, DataFrame]:
    """The nine dashboard analyses, each from the stored star-schema tables alone."""
    events, channels = spark.table("fact_events"), spark.table("dim_marketing_channel")
    spend = spark.table("fact_channel_spend")
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    orders = spark.table("fact_orders").select(
        "order_id", "user_key", "channel_id", "order_status", day.alias("order_date"), day.alias("order_ts"),
        F.col("total_payment_value").alias("payment"),
    )
    owned, sales_made = orders.where("user_key is not null"), orders.where(valid_status())
    retained = retention.customer_retention(person_days(owned.where(valid_status()).drop("payment")), last_order_date(sales_made))
    by_category = sales.state_category_revenue(
        spark.table("fact_order_items"), spark.table("dim_users"), spark.table("dim_products")
    )
    return {
        "conversion_funnel": funnel.conversion_funnel(events),
        "funnel_by_channel": funnel.funnel_by_channel(events, channels),
        "stage_transition_times": funnel.stage_transition_times(events),
        "acquisition_cost": marketing.acquisition_cost(owned, spend, channels),
        "return_on_ad_spend": marketing.return_on_ad_spend(sales_made, spend, channels),
        "order_value_trend": sales.order_value_trend(sales_made),
        "churn_by_cohort": retention.churn_by_cohort(retained),
        "top_category_by_state": sales.top_category_by_state(by_category),
        "customer_retention": retained,
    }


def report_values(report: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """One row per report row and non-key column, all as text: keys, column name and value."""
    text = report.select(*(F.col(c).cast("string").alias(c) for c in report.columns))
    second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
    ids = [F.lit(name).alias("report_name"), F.col(keys[0]).alias("key_1"), second.alias("key_2")]
    measures = [c for c in report.columns if c not in keys]
    return text.select(*ids, *measures).unpivot(["report_name", "key_1", "key_2"], measures, "measure", "value")


def dashboard_from_star_schema(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the star schema, then the nine dashboard reports from it; return all their values as text.

    The raw tables are cleaned once, when the star schema is built.
    """
    wh = _warehouse(spark, warehouse)
    build_star_schema(spark, tables_dir, wh)
    values = []
    for name, report in star_reports(spark).items():
        stored = replace_table(report, name, wh, single_file=name != "customer_retention")
        values.append(report_values(stored, name, REPORT_KEYS[name]))
    return reduce(DataFrame.unionByName, values)


LOOKUPS = {
    "channels": ("channel_id", ("channel_id", "channel_name", "channel_type", "avg_cost_per_session", "acquisition_weight")),
    "category_names": ("category_name", ("category_name", "category_name_english")),
}


def load_lookups(spark: SparkSession, frames: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Check and store lookup frames; a bad lookup raises naming it and is not stored."""
    checked = {name: checked_lookup(df, name, *LOOKUPS[name]) for name, df in frames.items()}
    for name, df in checked.items():
        replace_table(df, name, warehouse)
    return _row_counts(spark, list(checked), "table_name")


def load_lookup_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the channel and category lookups (Parquet) with fixed schemas and store them."""
    frames = {
        name: read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name], name) for name in LOOKUPS
    }
    return load_lookups(spark, frames, _warehouse(spark, warehouse))


def load_lookup_csvs(spark: SparkSession, paths: dict[str, str], warehouse: str) -> DataFrame:
    """Load lookups exported as CSV with a header (a leading byte-order mark is ignored)."""
    frames = {name: read_csv(spark, path, RAW_SCHEMAS[name]) for name, path in paths.items()}
    return load_lookups(spark, frames, warehouse)


def _batch_and_stored(batch: DataFrame, table: str, scope: Sequence[str], month_of: str, full_reload: bool) -> DataFrame:
    """``batch`` with its month, and the stored rows that it may replace: those that share its ``scope``.

    A table that is not stored by month yet is taken whole, as it will be written anew.
    """
    spark = batch.sparkSession
    dated = batch.withColumn(MONTH, year_month(month_of))
    if full_reload or not spark.catalog.tableExists(table):
        return dated
    stored = spark.table(table).withColumn(MONTH, year_month(month_of))
    if is_monthly(spark, table):
        stored = stored.join(batch.select(*scope).distinct(), list(scope), "left_semi")
    return stored.select(*dated.columns).unionByName(dated)


def _store_months(
    rows: DataFrame, table: str, warehouse: str, keys: Sequence[str], scope: Sequence[str], full_reload: bool
) -> DataFrame:
    """Merge ``rows`` into ``table``, or create it from them; returns the table without its month column."""
    spark = rows.sparkSession
    if full_reload or not is_monthly(spark, table):
        create_monthly(rows, table, warehouse)
    else:
        merge_monthly(rows, table, warehouse, keys, scope)
    return spark.table(table).drop(MONTH)


def upsert_latest(
    batch: DataFrame,
    table: str,
    warehouse: str,
    keys: Sequence[str],
    version_column: str,
    month_of: str,
    full_reload: bool = False,
) -> DataFrame:
    """Merge ``batch`` into ``table`` keeping, per key, the row with the greatest ``version_column``.

    Rows tied on the version are copies. The merge is a grouped ``max_by`` over
    the batch and the stored rows with its keys, so batch order and replays do not
    matter. The table is stored by month of ``month_of``, and only months that
    change are written. ``full_reload`` ignores what is stored and rebuilds the
    table from ``batch``.
    """
    combined = _batch_and_stored(batch, table, keys, month_of, full_reload)
    rest = [c for c in combined.columns if c not in keys and c != version_column]
    merged = combined.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), version_column).alias("_r"), F.max(version_column).alias(version_column)
    )
    out = merged.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest], version_column).select(*combined.columns)
    return _store_months(out, table, warehouse, keys, keys, full_reload)


def append_distinct(
    batch: DataFrame, table: str, warehouse: str, scope: Sequence[str], month_of: str, full_reload: bool = False
) -> DataFrame:
    """Add ``batch`` rows to ``table`` unless an equal row is already stored (replays are harmless).

    Equal rows share their ``scope`` columns, which are never NULL. Only months that get new rows are written.
    """
    combined = _batch_and_stored(batch, table, scope, month_of, full_reload).distinct()
    return _store_months(combined, table, warehouse, batch.columns, scope, full_reload)


def order_snapshot_is_bad(statuses: Sequence[str] = ORDER_STATUSES):
    """A snapshot row fails validation on an unknown or NULL status or an update before purchase."""
    status = F.col("order_status")
    return (
        status.isNull()
        | ~status.isin(*statuses)
        | (F.col("updated_at") < F.col("order_purchase_timestamp"))
    )


def merge_order_snapshots(
    batch: DataFrame,
    warehouse: str,
    table: str = "current_orders",
    quarantine: str = "order_snapshot_quarantine",
    full_reload: bool = False,
) -> DataFrame:
    """Upsert one batch of order snapshots; rows failing validation go to the quarantine table."""
    bad = order_snapshot_is_bad()
    purchased = "order_purchase_timestamp"
    append_distinct(batch.where(bad), quarantine, warehouse, ["order_id"], purchased, full_reload)
    return upsert_latest(batch.where(~bad), table, warehouse, ["order_id"], "updated_at", purchased, full_reload)


def ingest_order_snapshots(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the current-orders table from all order snapshot rows and return it."""
    raw = RawTables(spark, tables_dir)
    return merge_order_snapshots(raw.shop_orders, _warehouse(spark, warehouse), full_reload=True)


def order_snapshot_quarantine(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest all order snapshots and return those that failed validation, for repair and re-delivery."""
    ingest_order_snapshots(spark, tables_dir, warehouse)
    return spark.table("order_snapshot_quarantine").drop(MONTH)


def sessionize_events(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Cut the storefront events into visits and store them as ``event_visits``."""
    visits = marketplace.sessionize_events(RawTables(spark, tables_dir).web_events)
    return replace_table(visits, "event_visits", _warehouse(spark, warehouse))


def merge_spend_reports(
    batch: DataFrame, warehouse: str, table: str = "daily_ad_spend", full_reload: bool = False
) -> DataFrame:
    """Upsert one batch of campaign reports into the daily spend table; the latest report wins."""
    cols = ["spend_date", "campaign_id", "channel_id", "spend_amount", "reported_at"]
    keys = ["spend_date", "campaign_id"]
    return upsert_latest(batch.select(*cols), table, warehouse, keys, "reported_at", "spend_date", full_reload)


def merge_ad_spend_reports(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the daily spend table from all campaign spend reports and return it."""
    raw = RawTables(spark, tables_dir)
    return merge_spend_reports(raw.ad_spend, _warehouse(spark, warehouse), full_reload=True)


def distinct_buyers_by_period(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store a sketch of each day's buyers as ``daily_buyers`` and estimate the buyers of every span of months from it."""
    raw = RawTables(spark, tables_dir)
    orders = person_orders(raw.shop_orders, raw.shop_customers)
    stored = replace_table(approx.daily_buyer_sketches(orders), "daily_buyers", _warehouse(spark, warehouse))
    return approx.distinct_buyers_by_period(stored)
