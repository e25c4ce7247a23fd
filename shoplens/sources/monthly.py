"""Tables stored by month, whose merges rewrite only the months they change.

A monthly table is partitioned by ``year_month``. Every month points at a
folder of its own, so a merge writes new folders for the months that change and
then switches those months over, one by one. The other months keep their files.
A merge that is interrupted leaves each month either old or new; running it
again finishes the job, because a merge of rows already stored changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import shared_folder
from shoplens.sources.sinks import new_version

MONTH = "year_month"


def _write_months(df: DataFrame, name: str, warehouse: str) -> str:
    """Write ``df`` into one folder per month; large months are spread over several tasks."""
    path = new_version(name, warehouse)
    df.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
    return path


def create_monthly(df: DataFrame, name: str, warehouse: str) -> DataFrame:
    """Store ``df`` as monthly table ``name``, replacing any earlier table of that name.

    ``df`` has a text column ``year_month`` without NULLs. It becomes the last column.
    """
    spark = df.sparkSession
    path = _write_months(df, name, warehouse)
    columns = [field for field in df.schema.fields if field.name != MONTH]
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}, {MONTH} string) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def is_monthly(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` is a stored table partitioned by month."""
    if not spark.catalog.tableExists(name):
        return False
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == [MONTH]


def _differences(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per month that has any: rows inserted, and rows updated in a column other than the month.

    A month that only loses rows, or passes them on to another month, has zeros. An interrupted
    merge can leave a row in its old month and in its new one; both months then count as changed.
    """
    rest = [c for c in new.columns if c not in keys and c != MONTH]
    side = F.struct(F.col(MONTH).alias("month"), F.struct(F.lit(1).alias("stored"), *rest).alias("row"))
    both = new.select(*keys, side.alias("_new")).unionByName(old.select(*keys, side.alias("_old")), allowMissingColumns=True)
    pairs = both.groupBy(*keys).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"), F.min("_old").alias("_copy"))
    inserted = F.col("_old").isNull()
    updated = ~inserted & F.col("_new").isNotNull() & ~F.col("_new.row").eqNullSafe(F.col("_old.row"))

    def effect(month: str, inserts: Column, updates: Column) -> Column:
        return F.struct(F.col(month).alias(MONTH), inserts.cast("long").alias("inserted"), updates.cast("long").alias("updated"))

    none = F.lit(0)
    effects = F.array(effect("_new.month", inserted, updated), effect("_old.month", none, none), effect("_copy.month", none, none))
    same = F.col("_new").eqNullSafe(F.col("_old")) & F.col("_old").eqNullSafe(F.col("_copy"))
    changed = pairs.where(~same).select(F.inline(effects))
    return changed.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(
        F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated")
    )


def merge_monthly(
    rows: DataFrame, name: str, warehouse: str, keys: Sequence[str], scope: Sequence[str] | None = None
) -> dict[str, tuple[int, int]]:
    """Put ``rows`` in the place of the stored rows of monthly table ``name`` that share their ``scope``.

    ``keys`` identify one row, in ``rows`` as in the table. ``scope`` (default: the keys; never
    NULL) says what ``rows`` replace: with ``order_id``, all stored lines of the orders in ``rows``
    give way to the lines in ``rows``, in whichever month they were stored. Returns, for each month
    that was rewritten, how many rows were inserted and how many updated. These few numbers, one
    pair per calendar month, are all that reaches the driver.
    """
    spark = rows.sparkSession
    shared_folder(spark)  # checkpoints need the shared folder
    scope = list(scope or keys)
    stored = spark.table(name)
    fresh = rows.select(*stored.columns).checkpoint(eager=True)  # read several times below
    replaced = fresh.select(*scope).distinct()
    changes = _differences(fresh, stored.join(replaced, scope, "left_semi"), keys).collect()
    if not changes:
        return {}
    months = [change[MONTH] for change in changes]
    kept = stored.where(F.col(MONTH).isin(months)).join(replaced, scope, "left_anti")
    path = _write_months(kept.unionByName(fresh.where(F.col(MONTH).isin(months))), name, warehouse)
    written = spark.read.schema(stored.schema).parquet(path).select(MONTH).distinct().collect()
    filled = {row[MONTH] for row in written}
    for month in months:
        partition = f"PARTITION ({MONTH}='{month}')"
        if month in filled:
            location = f"LOCATION '{path}/{MONTH}={month}'"
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} {location}")
            spark.sql(f"ALTER TABLE {name} {partition} SET {location}")
        else:  # every row moved to another month or was replaced by none
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")
    spark.catalog.refreshTable(name)
    return {change[MONTH]: (change["inserted"], change["updated"]) for change in changes}
