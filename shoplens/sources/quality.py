"""Data-quality counts and checked lookup loads for the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.raw import RawTables


def _long_counts(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into ``(table_name, check, violations)`` rows."""
    pairs = [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations")) for c in counts.columns]
    return counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*pairs)).alias("p")).select(
        "table_name", "p.check", "p.violations"
    )


def table_checks(table: str, df: DataFrame) -> DataFrame:
    """Rows, exact repeats and NULLs per column of one table, as long-format rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns],
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    base = _long_counts(table, counts)
    # repeated_rows = rows - distinct rows, written as two signed parts and summed.
    repeated = _long_counts(table, counts.select(F.col("rows").alias("repeated_rows"))).unionByName(
        _long_counts(table, distinct_rows.select((-F.col("distinct_rows")).alias("repeated_rows")))
    )
    return base.unionByName(repeated)


def _count_rows(table: str, check: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(check)).transform(lambda c: _long_counts(table, c))


def validate_raw_tables(raw: RawTables) -> DataFrame:
    """One row per ``(table_name, check)`` with the number of violating rows.

    Checks per table: ``rows``, ``repeated_rows`` (rows minus distinct rows) and
    ``null_<column>``. Cross-table checks: orphan order and product ids, channel
    ids unknown to the channel lookup and re-delivered event ids. Every check is
    an aggregate or an anti-join; nothing is collected.
    """
    parts = [table_checks(name, raw.table(name)) for name in
             ("web_events", "shop_orders", "shop_customers", "order_lines", "order_payments",
              "catalog_products", "category_names", "channels", "ad_spend")]
    order_ids = raw.shop_orders.select("order_id").distinct()
    channel_ids = raw.channels.select("channel_id")
    products = raw.catalog_products.select("product_id")
    for table in ("order_lines", "order_payments"):
        orphans = raw.table(table).join(order_ids, "order_id", "left_anti")
        parts.append(_count_rows(table, "orphan_order_id", orphans))
    parts.append(_count_rows("order_lines", "orphan_product_id",
                             raw.order_lines.join(products, "product_id", "left_anti")))
    for table in ("web_events", "shop_orders", "ad_spend"):
        unknown = raw.table(table).where(F.col("channel_id").isNotNull()).join(
            channel_ids, "channel_id", "left_anti"
        )
        parts.append(_count_rows(table, "unknown_channel", unknown))
    events = raw.web_events
    repeated_ids = events.agg(
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("repeated_event_id")
    )
    parts.append(_long_counts("web_events", repeated_ids))
    long = reduce(DataFrame.unionByName, parts)
    return long.groupBy("table_name", "check").agg(F.sum("violations").cast("bigint").alias("violations")).orderBy(
        "table_name", "check"
    )


class LookupRejected(ValueError):
    """A lookup table holds a malformed value, a NULL key or a repeated key."""


def checked_lookup(df: DataFrame, table: str, key: str, required: tuple[str, ...]) -> DataFrame:
    """Fail with the table's name if a required value is NULL or the key repeats.

    Lookups are small and fixed, so the check is one aggregate over them.
    """
    try:
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("keys"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
        ).first()
    except Exception as err:  # a value that does not fit its declared type
        raise LookupRejected(f"lookup {table} rejected: malformed value ({err.__class__.__name__})") from err
    problems = [f"{stats[f'null_{c}']} NULL {c}" for c in required if stats[f"null_{c}"]]
    if stats["keys"] != stats["rows"] - stats[f"null_{key}"]:
        problems.append(f"repeated {key}")
    if problems:
        raise LookupRejected(f"lookup {table} rejected: " + ", ".join(problems))
    return df
