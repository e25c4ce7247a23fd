"""Streaming jobs: stop and restart from saved progress gives the uninterrupted result.

Each test lands a raw table as several files in landing order (by
``ingested_at`` or ``updated_at``), runs the stream over the first files,
stops, lands the rest and restarts from the same checkpoint. The final result
must equal the plain SQL statement over the whole table.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck, tables
from helpers import norm, rows_of, same_rows
from shoplens.sql_specs import sql_specs
from shoplens.streaming import events as ev
from shoplens.streaming.common import read_batches, run_until_caught_up, table_stream

SF = "sf0.01"
PARTS = 6


def _land(spark, table, order_col, landing, parts):
    """Write ``table`` as ``parts`` files in landing order; return a function landing files [a, b)."""
    df = spark.read.parquet(f"{tables(SF)}/{table}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, *df.columns)))
    staged = f"{landing}/_staged_{table}"
    ranked.write.partitionBy("_part").parquet(staged)

    def land(a, b):
        for p in range(a + 1, b + 1):
            spark.read.parquet(f"{staged}/_part={p}").coalesce(1).write.mode("append").parquet(
                f"{landing}/{table}.parquet"
            )

    return land


def _sql(name):
    return [tuple(norm(v) for v in r) for r in duck(tables(SF)).execute(sql_specs()[name]).fetchall()]


def test_event_ingest_survives_restart_and_replay(spark, scratch_dir):
    land = _land(spark, "web_events", "ingested_at", scratch_dir, PARTS)
    target, checkpoint = f"{scratch_dir}/events", f"{scratch_dir}/checkpoint"
    land(0, 3)
    run_until_caught_up(ev.start_event_ingest(table_stream(spark, scratch_dir, "web_events", 1), target, checkpoint))
    land(3, PARTS)
    run_until_caught_up(ev.start_event_ingest(table_stream(spark, scratch_dir, "web_events", 1), target, checkpoint))
    got = read_batches(spark, target, ev.INGESTED_SCHEMA)
    assert same_rows(rows_of(got), _sql("ingest_events_stream"))
    # Replaying the first batch (the first landed file) rewrites only its own partition.
    before = rows_of(got)
    ev.append_new_events(target)(spark.read.parquet(f"{scratch_dir}/_staged_web_events/_part=1"), 0)
    assert same_rows(rows_of(read_batches(spark, target, ev.INGESTED_SCHEMA)), before)


def test_cart_alerts_across_batches_and_restart(spark, scratch_dir):
    land = _land(spark, "web_events", "ingested_at", scratch_dir, PARTS)
    target, checkpoint = f"{scratch_dir}/decisions", f"{scratch_dir}/checkpoint"
    land(0, 3)
    run_until_caught_up(ev.start_cart_alerts(table_stream(spark, scratch_dir, "web_events", 1), target, checkpoint))
    land(3, PARTS)
    run_until_caught_up(ev.start_cart_alerts(table_stream(spark, scratch_dir, "web_events", 1), target, checkpoint))
    sent = read_batches(spark, f"{target}/alerts", ev.ALERT_SCHEMA)
    # Each session is alerted at most once.
    assert 0 < sent.count() == sent.select("session_id").distinct().count()
    got = ev.alerts_at_end_of_input(spark, target)
    assert same_rows(rows_of(got), _sql("streaming_cart_abandonment_alerts"))


def test_late_purchase_corrects_the_final_alerts(spark, scratch_dir):
    from shoplens.sources.raw import RAW_SCHEMAS

    # Made-up sessions: s1 buys 10 minutes after its cart, but that lands six days later.
    t, day = dt.datetime(2024, 3, 1, 10), dt.timedelta(days=1)
    target, checkpoint = f"{scratch_dir}/found", f"{scratch_dir}/checkpoint"
    landings = [
        [("s1", "add_to_cart", 3, t, t), ("s2", "add_to_cart", 3, t, t), ("s3", "add_to_cart", 3, t + 5 * day, t + 5 * day)],
        [("s1", "purchase", 5, t + dt.timedelta(minutes=10), t + 6 * day)],
    ]
    for number, rows in enumerate(landings):
        data = [(10 * number + i, s, 1, stage, n, at, landed, None) for i, (s, stage, n, at, landed) in enumerate(rows)]
        frame = spark.createDataFrame(data, RAW_SCHEMAS["web_events"]).coalesce(1)
        frame.write.mode("append").parquet(f"{scratch_dir}/web_events.parquet")
        run_until_caught_up(ev.start_cart_alerts(table_stream(spark, scratch_dir, "web_events"), target, checkpoint))
    sent = read_batches(spark, f"{target}/alerts", ev.ALERT_SCHEMA)
    assert sorted(r.session_id for r in sent.collect()) == ["s1", "s2"]
    assert sorted(r.session_id for r in ev.alerts_at_end_of_input(spark, target).collect()) == ["s2", "s3"]


def test_purchase_summaries_keep_every_answer(spark):
    # Random sessions in three batches: the summaries decide as all rows would.
    rng, t = random.Random(4), dt.datetime(2024, 3, 1)
    rows = [
        (f"s{rng.randrange(60)}", rng.choice([None, 1, 2]), rng.choice(["add_to_cart", *["purchase"] * 4]),
         t + dt.timedelta(minutes=rng.randrange(600)), rng.randrange(3))
        for _ in range(900)
    ]
    events = spark.createDataFrame(
        rows, "session_id string, channel_id int, stage string, stage_timestamp timestamp_ntz, batch int"
    )
    times = [ev.cart_and_purchase_times(events.where(f"batch = {i}")) for i in range(3)]
    want = set()
    for session in {row[0] for row in rows}:
        carts = [row[3] for row in rows if row[0] == session and row[2] == "add_to_cart"]
        bought = [row[3] for row in rows if row[0] == session and row[2] == "purchase"]
        if carts and not any(min(carts) <= p <= min(carts) + dt.timedelta(minutes=30) for p in bought):
            want.add((session, min(carts)))
    found = ev.abandoned_carts(times[0].unionByName(times[1]).unionByName(times[2])).collect()
    assert {(row.session_id, row.cart_time) for row in found} == want


def test_cart_alert_window_edges(spark, scratch_dir):
    from shoplens.sources.raw import RAW_SCHEMAS

    # Made-up sessions for the test, one edge case each.
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        ("s1", 1, "add_to_cart", t), ("s1", 1, "purchase", t + 30 * m),  # purchase exactly at the window end
        ("s2", 1, "add_to_cart", t), ("s2", 1, "purchase", t + 30 * m + dt.timedelta(microseconds=1)),
        ("s3", 1, "purchase", t - m), ("s3", 1, "add_to_cart", t),  # purchase before the cart
        ("s4", None, "add_to_cart", t), ("s4", 2, "add_to_cart", t - 10 * m),  # the earliest cart decides
        ("s5", 3, "add_to_cart", t), ("s5", None, "add_to_cart", t),  # tie: smallest channel, NULL last
        ("s6", 4, "session_start", t + 10 * 24 * 60 * m),  # a much later event moves the watermark on
    ]
    stages = {"session_start": 1, "add_to_cart": 3, "purchase": 5}
    data = [(i, s, ch, st, stages[st], ts, ts, None) for i, (s, ch, st, ts) in enumerate(rows)]
    spark.createDataFrame(data, RAW_SCHEMAS["web_events"]).write.parquet(f"{scratch_dir}/web_events.parquet")
    got = sorted((r[0], r[1], r[2]) for r in ev.streaming_cart_abandonment_alerts(spark, scratch_dir).collect())
    assert got == [("s2", 1, t), ("s3", 1, t), ("s4", 2, t - 10 * m), ("s5", 3, t)]


@pytest.mark.parametrize(
    "name, counts",
    [
        ("streaming_funnel_counts", ev.funnel_counts),
        ("streaming_hourly_sessions_by_channel", ev.hourly_sessions_by_channel),
    ],
)
def test_live_counts_survive_restart(spark, scratch_dir, name, counts):
    land = _land(spark, "web_events", "ingested_at", scratch_dir, 4)
    target, checkpoint = f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint"
    for first, last in ((0, 2), (2, 4)):
        land(first, last)
        stream = counts(table_stream(spark, scratch_dir, "web_events", 1))
        run_until_caught_up(ev.start_live_counts(stream, target, checkpoint))
    # a batch that is still being written is not read
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/batch_id=99")
    assert same_rows(rows_of(ev.read_live_counts(spark, target, "unused int")), _sql(name))
