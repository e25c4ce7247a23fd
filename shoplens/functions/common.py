"""Column helpers shared by every analysis.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation; none of them starts a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_folder

# Order states that do not count as a sale.
EXCLUDED_STATUSES = ("canceled", "unavailable")

# Funnel stages in storefront order; stage_order is the 1-based position.
FUNNEL_STAGES = ("session_start", "product_view", "add_to_cart", "checkout_start", "purchase")

# A session id with this prefix was labelled converted upstream.
CONVERTED_PREFIX = "S-"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 100, places: int = 2) -> Column:
    """``round(scale * num / den, places)`` rounded half away from zero.

    Computed exactly with integer division, ``(2|N| + |D|) div 2|D|`` on decimals,
    so no intermediate rounding can push a value across a half-cent boundary.
    Inputs may be counts or money with up to four decimals. A zero or NULL
    denominator gives NULL instead of an error.
    """
    n = col_(num).cast("decimal(28,4)") * F.lit(scale * 10**places).cast("decimal(8,0)")
    d = col_(den).cast("decimal(28,4)")
    units = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -units).otherwise(units)
    exact = signed.cast("decimal(38,0)") / F.lit(10**places).cast("decimal(20,0)")
    return F.when(d != 0, exact.cast(f"decimal(18,{places})"))


def valid_status(status: str | Column = "order_status", excluded: Sequence[str] = EXCLUDED_STATUSES) -> Column:
    """True for a sale: status present and not in the excluded list (``NOT IN`` drops NULL)."""
    s = col_(status)
    return s.isNotNull() & ~s.isin(*excluded)


def year_month(ts: str | Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp; sorts in time order."""
    return F.date_format(col_(ts), "yyyy-MM")


def month_start(d: str | Column) -> Column:
    """First day of the month as a ``date``."""
    return F.trunc(col_(d).cast("date"), "month")


def date_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp."""
    return F.date_format(col_(ts), "yyyyMMdd").cast("int")


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """Elapsed microseconds between two timestamps as an exact decimal."""
    return F.timestamp_diff("MICROSECOND", col_(earlier), col_(later)).cast("decimal(20,0)")


def ntile_from_rank(rank: str | Column, total: str | Column, buckets: int) -> Column:
    """NTILE(buckets) computed from a 1-based rank and the row total.

    Groups differ in size by at most one and the larger groups come first,
    exactly as SQL ``NTILE`` splits them.
    """
    r = col_(rank).cast("long")
    n = col_(total).cast("long")
    q = F.floor(n / buckets).cast("long")
    rem = n - q * buckets
    big = rem * (q + 1)  # rows held by the larger groups
    return (
        F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1)
        .otherwise(rem + F.floor((r - big - 1) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def with_global_rank(df: DataFrame, order_by: Iterable[Column], name: str) -> DataFrame:
    """Add a 1-based position in a total order, computed without a single-partition window.

    The rows are range-partitioned on the sort keys and sorted inside each
    partition; every row gets its index inside its partition, and one small
    per-partition count, turned into running offsets, lifts that index to a
    global position. The sorted, indexed rows are checkpointed so the counts and
    the rows come from the same materialised partitioning.
    """
    shared_folder(df.sparkSession)  # checkpoints need the shared folder
    keys = list(order_by)
    indexed = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    offsets = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = offsets.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition, so broadcasting it is always safe.
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )
