"""Timed cart alerts against a plain clock that looks at all known events at every stroke."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import tables
from helpers import rows_of
from shoplens.sources.raw import RAW_SCHEMAS
from shoplens.streaming import alert_latency as al
from shoplens.streaming import events as ev
from shoplens.streaming.common import read_batches, run_until_caught_up, table_stream

MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2024, 3, 1)


def _events():
    """Made-up sessions whose events land up to some hours late."""
    rng, rows = random.Random(5), []
    for i in range(900):
        at = START + rng.choice([MINUTE, MINUTE * 10, MINUTE / 7]) * rng.randrange(60)
        late = rng.choice([0 * MINUTE, MINUTE * rng.randrange(9), MINUTE * rng.randrange(400)])
        stage, number = rng.choice([("add_to_cart", 3), ("purchase", 5), ("product_view", 2)])
        rows.append((i, f"s{rng.randrange(250)}", rng.choice([None, 1]), stage, number, at, at + late, None))
    return sorted(rows, key=lambda row: row[6])


def _plain(rows):
    alerts, wait = {}, 30 * MINUTE
    for stroke in (START + 10 * MINUTE * i for i in range(1, 200)):
        known = [row for row in rows if row[6] < stroke]
        for session in {row[1] for row in known} - set(alerts):
            carts = [row[5] for row in known if row[1] == session and row[3] == "add_to_cart"]
            bought = [row[5] for row in known if row[1] == session and row[3] == "purchase"]
            if carts and stroke >= min(carts) + wait and not any(min(carts) <= p <= min(carts) + wait for p in bought):
                alerts[session] = min(carts), stroke
    return alerts


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_of_a_stream_that_restarts(spark, scratch_dir, parts):
    rows, target = _events(), f"{scratch_dir}/out"
    for part in range(parts):  # each part lands after the one before; the stream stops in between
        landed = rows[part * len(rows) // parts : (part + 1) * len(rows) // parts]
        spark.createDataFrame(landed, RAW_SCHEMAS["web_events"]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/web_events.parquet")
        run_until_caught_up(al.start_timed_alerts(table_stream(spark, scratch_dir, "web_events"), target, f"{scratch_dir}/checkpoint"))
    want, found = _plain(rows), {row.session_id: row for row in al.alert_latency(spark, target).collect()}
    assert {session: (row.cart_time, row.emitted_at) for session, row in found.items()} == want
    for row in found.values():
        assert row.delay_minutes == pytest.approx((row.emitted_at - row.cart_time).total_seconds() / 60 - 30)
    sent = [row.session_id for row in read_batches(spark, f"{target}/alerts", al.ALERT_SCHEMA).collect()]
    assert len(sent) == len(set(sent)) and set(sent) <= set(want)
    true = {row.session_id for row in ev.abandoned_carts(read_batches(spark, f"{target}/times", al.TIMES_SCHEMA)).collect()}
    assert {session for session, row in found.items() if not row.false_alarm} == true and true < set(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_true_alarms_are_the_abandoned_carts(spark, folder):
    found = al.streaming_cart_abandonment_alerts_latency(spark, tables(folder)).where("not false_alarm")
    want = ev.streaming_cart_abandonment_alerts(spark, tables(folder))
    assert sorted(rows_of(found.select("session_id"))) == sorted(rows_of(want.select("session_id")))
