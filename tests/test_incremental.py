"""Incremental loads: stored facts equal a full build, and only changed months are written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables
from helpers import rows_of, same_rows
from shoplens import reports
from shoplens.plans import incremental, jobs
from shoplens.sources.monthly import MONTH, create_monthly, is_monthly, merge_monthly
from shoplens.sources.raw import RawTables

FACTS = tuple(incremental.FACT_KEYS)


def _folders(spark, name):
    """Month → the version folder that its files lie in."""
    files = (file.rsplit("/", 2) for file in spark.table(name).inputFiles())
    return {month.split("=")[1]: version for version, month, _ in files}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_facts_equal_a_full_build(spark, scratch_dir, folder):
    path = tables(folder)
    report = rows_of(incremental.update_star_schema(spark, path, scratch_dir))
    assert len({row[:2] for row in report}) == len(report)
    for name in FACTS:
        full = getattr(reports, f"build_{name}")(spark, path)
        assert same_rows(rows_of(spark.table(name).select(*full.columns)), rows_of(full)), name
        assert sum(sum(row[2:]) for row in report if row[0] == name) == full.count()
    assert all(row[3] == 0 for row in report if row[0] == "fact_events")

    before = {name: _folders(spark, name) for name in FACTS}
    raw = RawTables(spark, path)
    landed = F.lit("2000-01-01").cast("timestamp_ntz")  # everything lands once more
    assert incremental.add_landed_rows(raw, scratch_dir, landed) == {name: {} for name in FACTS}
    assert {name: _folders(spark, name) for name in FACTS} == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_counts_rows_by_comparing_both_loads(spark, scratch_dir, folder):
    raw = RawTables(spark, tables(folder))
    latest = raw.shop_orders.agg(F.max("order_purchase_timestamp")).first()[0]
    cut_off = F.lit(latest.replace(day=1, hour=0, minute=0, second=0, microsecond=0)).cast("timestamp_ntz")
    incremental.load_facts(raw, scratch_dir, cut_off)

    def snapshot():
        found = {}
        for name, (keys, _) in incremental.FACT_KEYS.items():
            for row in spark.table(name).collect():
                found[(name, *(row[key] for key in keys))] = row
        return found

    first, folders = snapshot(), {name: _folders(spark, name) for name in FACTS}
    changes = incremental.add_landed_rows(raw, scratch_dir, cut_off)
    want = {}
    for key, row in snapshot().items():
        counts = want.setdefault((key[0], row[MONTH]), [0, 0, 0])
        counts[0 if key not in first else 1 if first[key] != row else 2] += 1
    report = {row[:2]: list(row[2:]) for row in rows_of(incremental.load_report(spark, changes))}
    assert report == want and any(counts[0] for counts in want.values())
    for name in FACTS:
        for month, folder_now in _folders(spark, name).items():
            inserted, updated, _ = want[(name, month)]
            assert (folders[name].get(month) != folder_now) == bool(inserted or updated), (name, month)


def test_rows_move_between_months_and_empty_months_disappear(spark, scratch_dir):
    columns = f"id int, note string, {MONTH} string"
    rows = [(1, "a", "2024-01"), (2, None, "2024-02"), (3, "c", "2024-03"), (4, "d", "2024-03")]
    create_monthly(spark.createDataFrame(rows, columns), "moving", scratch_dir)
    assert is_monthly(spark, "moving") and not is_monthly(spark, "no_such_table")
    batch = spark.createDataFrame([(1, "a", "2024-03"), (2, None, "2024-02"), (5, None, "2024-04")], columns)
    assert merge_monthly(batch, "moving", scratch_dir, ["id"]) == {"2024-01": (0, 0), "2024-03": (0, 0), "2024-04": (1, 0)}
    assert sorted(spark.table("moving").collect()) == sorted(
        [(1, "a", "2024-03"), (2, None, "2024-02"), (3, "c", "2024-03"), (4, "d", "2024-03"), (5, None, "2024-04")],
        key=lambda row: row[0],
    )
    assert merge_monthly(batch, "moving", scratch_dir, ["id"]) == {}
    assert merge_monthly(batch.limit(0), "moving", scratch_dir, ["id"]) == {}


def test_a_merge_finishes_an_interrupted_one(spark, scratch_dir):
    columns = f"id int, {MONTH} string"
    # row 1 was to move from January to March, but only March was switched over
    create_monthly(spark.createDataFrame([(1, "2024-01"), (2, "2024-01"), (1, "2024-03")], columns), "halfway", scratch_dir)
    merge_monthly(spark.createDataFrame([(1, "2024-03")], columns), "halfway", scratch_dir, ["id"])
    assert sorted(map(tuple, spark.table("halfway").collect())) == [(1, "2024-03"), (2, "2024-01")]


def test_first_load_may_be_empty(spark, scratch_dir):
    columns = f"id int, {MONTH} string"
    assert create_monthly(spark.createDataFrame([], columns), "starts_empty", scratch_dir).count() == 0
    batch = spark.createDataFrame([(1, "2024-01")], columns)
    assert merge_monthly(batch, "starts_empty", scratch_dir, ["id"]) == {"2024-01": (1, 0)}
    assert spark.table("starts_empty").count() == 1


def test_a_snapshot_batch_writes_only_its_months(spark, scratch_dir):
    orders = RawTables(spark, tables("odd")).shop_orders
    jobs.merge_order_snapshots(orders, scratch_dir, "co_months", "q_months", full_reload=True)
    before = _folders(spark, "co_months")
    newest = spark.table("co_months").orderBy(F.desc("order_purchase_timestamp"), "order_id").limit(1)
    later = newest.select(*orders.columns).withColumn("updated_at", F.expr("updated_at + INTERVAL 1 DAY"))
    jobs.merge_order_snapshots(later, scratch_dir, "co_months", "q_months")
    after = _folders(spark, "co_months")
    assert {month for month in after if after[month] != before[month]} == {newest.first()[MONTH]}
