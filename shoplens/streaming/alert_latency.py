"""Cart alerts on a clock of landing times: when each alert went out, and which were false alarms.

The clock strikes at every full ten minutes of landing time and knows the events that landed before. Each
micro-batch stores a small summary of its events and sends the alerts that are due by the latest stroke it
has seen. What an alert depends on has landed before its stroke, so how the input is cut into micro-batches
changes nothing, and a restart repeats and loses no alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.streaming.common import (
    path_exists, read_batches, run_folder, run_until_caught_up, table_stream, write_batch_partition,
)
from shoplens.streaming.events import abandoned_carts, cart_and_purchase_times

CLOCK = "10 minutes"
TIMES_SCHEMA = (
    "session_id string, cart_time timestamp_ntz, channel_id int, purchase_time timestamp_ntz, known_at timestamp_ntz"
)
ALERT_SCHEMA = "session_id string, cart_time timestamp_ntz, emitted_at timestamp_ntz"


def _after(time: Column) -> Column:
    """30 minutes after ``time``."""
    return time + F.expr("INTERVAL 30 MINUTES")


def landed_times(events: DataFrame) -> DataFrame:
    """First cart and purchase times per session, by the stroke of the clock at which they are first known."""
    stamped = events.withColumn("known_at", F.window("ingested_at", CLOCK).end)
    return cart_and_purchase_times(stamped, ["known_at"])


def due_alerts(times: DataFrame) -> DataFrame:
    """Each session's first alert: ``session_id, cart_time, emitted_at``.

    The earliest cart known can move to an earlier time when older events land. Only these moves matter, and
    there are few of them, so a session with very many events is no burden.
    """
    landing = Window.partitionBy("session_id").orderBy("known_at")
    carts = times.where("cart_time is not null").groupBy("session_id", "known_at").agg(F.min("cart_time").alias("cart_time"))
    before = F.min("cart_time").over(landing.rowsBetween(Window.unboundedPreceding, -1))
    moves = carts.withColumn("before", before).where("before is null or cart_time < before").drop("before")
    moves = moves.withColumn("moved_at", F.lead("known_at").over(landing))
    # the first stroke that is not before the end of the wait
    moves = moves.withColumn("stroke", F.window(_after(F.col("cart_time")) - F.expr("INTERVAL 1 MICROSECOND"), CLOCK).end)
    moves = moves.withColumn("emitted_at", F.greatest("stroke", "known_at")).where("moved_at is null or emitted_at < moved_at")
    moves = moves.select("session_id", "cart_time", "emitted_at")
    bought = times.where("purchase_time is not null").selectExpr("session_id as buyer", "purchase_time", "known_at as bought_known_at")
    stopped = (
        (F.col("session_id") == F.col("buyer")) & (F.col("bought_known_at") <= F.col("emitted_at"))
        & F.col("purchase_time").between(F.col("cart_time"), _after(F.col("cart_time")))
    )
    return moves.join(bought, stopped, "left_anti").groupBy("session_id").agg(
        F.min_by("cart_time", "emitted_at").alias("cart_time"), F.min("emitted_at").alias("emitted_at")
    )


def _unsent(spark: SparkSession, alerts: DataFrame, target: str, batch_id: int | None = None) -> DataFrame:
    if not path_exists(spark, f"{target}/alerts"):
        return alerts
    # a batch that runs again replaces its own alerts, but repeats none of the others
    sent = spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(f"{target}/alerts")
    if batch_id is not None:
        sent = sent.where(F.col("batch_id") != batch_id)
    return alerts.join(sent.select("session_id"), "session_id", "left_anti")


def _alert_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    spark = batch.sparkSession
    write_batch_partition(landed_times(batch), f"{target}/times", batch_id)
    # a stroke up to the latest landing has seen all that it will ever know
    write_batch_partition(batch.select(F.max("ingested_at").alias("latest")), f"{target}/clock", batch_id)
    latest = read_batches(spark, f"{target}/clock", "latest timestamp_ntz").select(F.max("latest")).scalar()
    alerts = due_alerts(read_batches(spark, f"{target}/times", TIMES_SCHEMA)).where(F.col("emitted_at") <= latest)
    write_batch_partition(_unsent(spark, alerts, target, batch_id), f"{target}/alerts", batch_id)


def start_timed_alerts(events: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the alert stream over ``events``, which land in the order of ``ingested_at``.

    ``target``/alerts has each alert once, with its time. A restart with the same ``checkpoint`` goes on.
    """
    writer = events.writeStream.foreachBatch(lambda batch, i: _alert_batch(batch, target, i)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()


def alert_latency(spark: SparkSession, target: str) -> DataFrame:
    """All alerts with their delay past the 30 minutes, and whether events that landed later prove them false.

    The clock goes on after the last event, so alerts that were still due are among them.
    """
    times = read_batches(spark, f"{target}/times", TIMES_SCHEMA)
    sent = read_batches(spark, f"{target}/alerts", ALERT_SCHEMA)
    alerts = sent.unionByName(_unsent(spark, due_alerts(times), target))
    abandoned = abandoned_carts(times).select("session_id", F.lit(False).alias("false_alarm"))
    late = F.timestamp_diff("MICROSECOND", _after(F.col("cart_time")), F.col("emitted_at")) / 60_000_000
    return alerts.join(abandoned, "session_id", "left").select(
        "session_id", "cart_time", "emitted_at", late.cast("double").alias("delay_minutes"),
        F.coalesce("false_alarm", F.lit(True)).alias("false_alarm"),
    )


def streaming_cart_abandonment_alerts_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart alerts as the stream sends them, with their delay, and the false alarms among them."""
    run = run_folder(spark, "alert_latency")
    events = table_stream(spark, tables_dir, "web_events")
    run_until_caught_up(start_timed_alerts(events, f"{run}/found", f"{run}/checkpoint"))
    return alert_latency(spark, f"{run}/found")
