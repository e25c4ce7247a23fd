"""Table jobs: reruns replace, merges ignore batch order and replays, lookups fail loudly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from helpers import rows_of, same_rows
from shoplens import reports
from shoplens.plans import jobs
from shoplens.sources.quality import LookupRejected
from shoplens.sources.raw import RAW_SCHEMAS, RawTables

SF = "sf0.001"


def test_star_schema_rerun_replaces(spark, scratch_dir):
    first = {r[0]: r[1] for r in jobs.build_star_schema(spark, tables(SF), scratch_dir).collect()}
    second = {r[0]: r[1] for r in jobs.build_star_schema(spark, tables(SF), scratch_dir).collect()}
    assert first == second and len(first) == 8
    assert first["fact_orders"] == reports.build_fact_orders(spark, tables(SF)).count()
    assert spark.table("fact_events").count() == reports.build_fact_events(spark, tables(SF)).count()


def test_customer_value_table_rerun_replaces(spark, scratch_dir):
    a = rows_of(jobs.refresh_customer_value_table(spark, tables(SF), scratch_dir))
    b = rows_of(jobs.refresh_customer_value_table(spark, tables(SF), scratch_dir))
    assert same_rows(a, b) and same_rows(a, rows_of(reports.customer_value(spark, tables(SF))))
    assert spark.table("fact_customer_retention").count() == len(a)


def test_csv_export_has_header_order_and_replaces(spark, scratch_dir):
    path = f"{scratch_dir}/churn"
    jobs.export_churn_summary_csv(spark, tables(SF), path)
    back = jobs.export_churn_summary_csv(spark, tables(SF), path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    lines = open(f"{path}/{parts[0]}").read().splitlines()
    assert lines[0] == "cohort_month,orders,churned_after,churn_rate_pct"
    months = [line.split(",")[0] for line in lines[1:]]
    assert months == sorted(months) and len(months) == back.count()
    import re

    for line in lines[1:]:
        month, orders, churned, rate = line.split(",")
        assert re.fullmatch(r"\d{4}-\d{2}-01", month) and re.fullmatch(r"-?\d+\.\d{2}", rate), line
    assert same_rows(rows_of(back), rows_of(reports.order_churn_summary(spark, tables(SF))))


def test_dashboard_reports_keep_order(spark, scratch_dir):
    counts = {r[0]: r[1] for r in jobs.refresh_dashboard_reports(spark, tables(SF), scratch_dir).collect()}
    assert set(counts) == set(jobs.DASHBOARD_REPORTS)
    assert [tuple(r) for r in spark.table("order_value_trend").collect()] == [
        tuple(r) for r in reports.order_value_trend(spark, tables(SF)).collect()
    ]


def _split(df, n):
    return [df.where(F.abs(F.hash(*df.columns)) % n == i) for i in range(n)]


def test_snapshot_merge_ignores_batch_order_and_replays(spark, scratch_dir):
    orders = RawTables(spark, tables("odd")).shop_orders
    full = rows_of(jobs.merge_order_snapshots(orders, scratch_dir, "co_full", "q_full", full_reload=True))
    batches = _split(orders, 3)
    for i, b in enumerate(reversed(batches)):
        jobs.merge_order_snapshots(b, scratch_dir, "co_parts", "q_parts", full_reload=(i == 0))
    jobs.merge_order_snapshots(batches[1], scratch_dir, "co_parts", "q_parts")  # a replayed batch
    assert same_rows(rows_of(spark.table("co_parts").drop("year_month")), full)
    assert same_rows(rows_of(spark.table("q_parts")), rows_of(spark.table("q_full")))
    assert spark.table("q_full").where("order_status IS NOT NULL AND updated_at >= order_purchase_timestamp "
                                       "AND order_status IN ('created','approved','invoiced','processing','shipped',"
                                       "'delivered','canceled','unavailable')").count() == 0


def test_spend_merge_ignores_batch_order(spark, scratch_dir):
    spend = RawTables(spark, tables("odd")).ad_spend
    full = rows_of(jobs.merge_spend_reports(spend, scratch_dir, "sp_full", full_reload=True))
    for i, b in enumerate(_split(spend, 4)):
        jobs.merge_spend_reports(b, scratch_dir, "sp_parts", full_reload=(i == 0))
    assert same_rows(rows_of(spark.table("sp_parts").drop("year_month")), full)


def test_lookup_with_repeated_key_fails_and_is_not_stored(spark, scratch_dir):
    channels = RawTables(spark, tables(SF)).channels
    bad = channels.unionByName(channels.limit(1))
    with pytest.raises(LookupRejected, match="channels"):
        jobs.load_lookups(spark, {"channels": bad}, f"{scratch_dir}/lk")
    assert not os.path.exists(f"{scratch_dir}/lk/channels")


def test_lookup_csv_with_byte_order_mark(spark, scratch_dir):
    # Made-up lookup rows for the test; the file starts with a byte-order mark and has no final newline.
    path = f"{scratch_dir}/category_names.csv"
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("category_name,category_name_english\nbrinquedos,toys\nbeleza_saude,health_beauty")
    counts = {r[0]: r[1] for r in jobs.load_lookup_csvs(spark, {"category_names": path}, f"{scratch_dir}/lk").collect()}
    assert counts == {"category_names": 2}
    stored = spark.table("category_names")
    assert stored.columns == ["category_name", "category_name_english"]
    assert sorted(rows_of(stored)) == [("beleza_saude", "health_beauty"), ("brinquedos", "toys")]


def test_lookup_csv_with_bad_value_fails(spark, scratch_dir):
    # Made-up channel rows for the test; the id "x" does not fit its integer type.
    path = f"{scratch_dir}/channels.csv"
    with open(path, "w") as f:
        f.write("channel_id,channel_name,channel_type,avg_cost_per_session,acquisition_weight\nx,Web,Paid,1.00,0.50\n")
    with pytest.raises(LookupRejected, match="channels"):
        jobs.load_lookup_csvs(spark, {"channels": path}, f"{scratch_dir}/lk2")


def test_validate_raw_tables_counts(spark):
    checks = {(r[0], r[1]): r[2] for r in reports.validate_raw_tables(spark, tables("odd")).collect()}
    raw = RawTables(spark, tables("odd"))
    for name in RAW_SCHEMAS:
        assert checks[(name, "rows")] == raw.table(name).count()
        assert checks[(name, "repeated_rows")] == raw.table(name).count() - raw.table(name).distinct().count()
    ev = raw.web_events
    assert checks[("web_events", "repeated_event_id")] == ev.count() - ev.select("event_id").distinct().count()
    assert checks[("shop_orders", "null_order_status")] == raw.shop_orders.where("order_status IS NULL").count()


def test_changed_raw_schema_fails_naming_the_table(spark, scratch_dir):
    from shoplens.sources.raw import SchemaMismatch

    raw = RawTables(spark, tables(SF))
    # A made-up export where channel_id arrives as text.
    raw.shop_orders.withColumn("channel_id", F.col("channel_id").cast("string")).write.parquet(
        f"{scratch_dir}/shop_orders.parquet"
    )
    with pytest.raises(SchemaMismatch, match="shop_orders.*channel_id"):
        RawTables(spark, scratch_dir).shop_orders


def test_raw_csv_landing_round_trips(spark, scratch_dir):
    from shoplens.sources.raw import land_raw_csvs

    raw = RawTables(spark, tables("odd"))
    paths = {}
    for name in RAW_SCHEMAS:
        path = f"{scratch_dir}/csv/{name}"
        raw.table(name).write.option("header", True).option("ignoreTrailingWhiteSpace", False).option(
            "ignoreLeadingWhiteSpace", False
        ).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
        paths[name] = path
    landed = land_raw_csvs(spark, paths, f"{scratch_dir}/landed")
    back = RawTables(spark, f"{scratch_dir}/landed")
    for name in RAW_SCHEMAS:
        assert landed[name] == raw.table(name).count()
        assert same_rows(rows_of(back.table(name)), rows_of(raw.table(name))), name


def test_shared_folder_is_the_same_on_every_call(spark, monkeypatch):
    from types import SimpleNamespace

    from shoplens import session

    def fake(master):
        context = SimpleNamespace(
            master=master, getConf=lambda: {}, getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None
        )
        return SimpleNamespace(sparkContext=context)

    assert session.shared_folder(fake("local[2]")) == session.shared_folder(fake("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(fake("spark://host:7077"))


def test_event_ids_are_unique_on_odd_rows(spark):
    from shoplens import reports

    events = reports.build_fact_events(spark, tables("odd"))
    assert events.count() == events.select("event_id").distinct().count()


def test_retention_report_is_written_by_several_tasks(spark, scratch_dir, monkeypatch):
    from shoplens.plans import jobs

    asked = {}
    monkeypatch.setattr(jobs, "replace_table", lambda df, name, wh, single_file=False: asked.update({name: single_file}))
    monkeypatch.setattr(jobs, "_row_counts", lambda *_: None)
    jobs.refresh_dashboard_reports(spark, tables("sf0.001"), scratch_dir)
    assert [name for name, single in asked.items() if not single] == ["customer_retention"]
