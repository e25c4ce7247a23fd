"""Structured Streaming jobs over the storefront event landing.

All jobs keep their progress (offsets and operator state) in a checkpoint
folder, so a stopped job restarts where it left off. Sinks are idempotent:
each micro-batch writes its own ``batch_id`` partition, and a replayed batch
overwrites itself.

No job drops late rows: the funnel and hourly counts keep exact state per
distinct key; the abandonment alerts are decided from stored summaries of
every batch, to which late rows add like any others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.raw import RAW_SCHEMAS
from shoplens.streaming.common import (
    latest_batch,
    path_exists,
    read_batches,
    run_folder,
    run_until_caught_up,
    table_stream,
    write_batch_partition,
)

EVENT_COLUMNS = ("session_id", "channel_id", "stage", "stage_order", "stage_timestamp")
INGESTED_SCHEMA = (
    "event_id bigint, session_id string, channel_id int, stage string, stage_order int, "
    "stage_timestamp timestamp_ntz, first_ingested_at timestamp_ntz"
)


# Exactly-once event ingestion --------------------------------------------------


def append_new_events(target: str):
    """foreachBatch sink: append each event id once to the events table at ``target``.

    Within the batch, copies collapse to the earliest landing; ids already
    stored by an earlier batch are dropped by an anti-join on the stored ids.
    Only the ``event_id`` column of stored rows inside the batch's id range is
    read, so with time-ordered ids each batch scans recent files only, however
    large the table grows. The batch is written as its own partition, so a
    batch replayed after a restart replaces its own rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the rule of the event fact table: the first landing, ties by the other columns
        firsts = batch.groupBy("event_id").agg(F.min(F.struct("ingested_at", *EVENT_COLUMNS)).alias("_e"))
        cached = firsts.select(
            "event_id", *[f"_e.{c}" for c in EVENT_COLUMNS], F.col("_e.ingested_at").alias("first_ingested_at")
        ).persist()
        firsts = cached
        try:
            lo, hi = cached.agg(F.min("event_id"), F.max("event_id")).first()
            if lo is not None and path_exists(spark, target):
                # Only stored ids inside this batch's id range can be copies; the range
                # filter reaches the Parquet scan, which skips files outside it.
                stored = (
                    spark.read.parquet(target)
                    .where((F.col("batch_id") < batch_id) & F.col("event_id").between(lo, hi))
                    .select("event_id")
                )
                firsts = firsts.join(stored, "event_id", "left_anti")
            write_batch_partition(firsts, target, batch_id)
        finally:
            cached.unpersist()

    return write


def start_event_ingest(events: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the ingestion stream from ``events`` (a streaming DataFrame) into ``target``."""
    writer = events.writeStream.foreachBatch(append_new_events(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the event landing as a stream, each event once, and return the events table."""
    run = run_folder(spark, "ingest_events")
    query = start_event_ingest(table_stream(spark, tables_dir, "web_events"), f"{run}/events", f"{run}/checkpoint")
    run_until_caught_up(query)
    return read_batches(spark, f"{run}/events", INGESTED_SCHEMA)


# Live funnel counts -------------------------------------------------------------


def funnel_counts(events: DataFrame) -> DataFrame:
    """Streaming distinct sessions per stage: exact dedup state per (stage, session), then counts."""
    reached = events.select("stage", "stage_order", "session_id").dropDuplicates()
    return reached.groupBy("stage", "stage_order").agg(F.count(F.lit(1)).alias("sessions_reached"))


def start_live_counts(counts: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start a stream that keeps the complete result of ``counts`` up to date under ``target``.

    Each micro-batch writes the result anew beside the earlier ones, so readers always find a whole
    one with ``read_live_counts``. A restart with the same ``checkpoint`` goes on from the saved counts.
    """
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, i: write_batch_partition(batch, target, i))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_live_counts(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The latest complete result under ``target`` (empty if there is none yet)."""
    latest = latest_batch(spark, target)
    return spark.createDataFrame([], schema) if latest is None else spark.read.parquet(latest)


def _run_complete(spark: SparkSession, result: DataFrame, job: str, schema: str) -> DataFrame:
    run = run_folder(spark, job)
    run_until_caught_up(start_live_counts(result, f"{run}/result", f"{run}/checkpoint"))
    return read_live_counts(spark, f"{run}/result", schema)


def streaming_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions reaching each stage, maintained from the event stream."""
    result = funnel_counts(table_stream(spark, tables_dir, "web_events"))
    return _run_complete(spark, result, "funnel_counts", "stage string, stage_order int, sessions_reached bigint")


# Hourly sessions by channel ----------------------------------------------------


def hourly_sessions_by_channel(events: DataFrame) -> DataFrame:
    """Per event-time hour and channel: distinct events and distinct sessions that started.

    Each event contributes an event unit and, for a session start, a session
    unit; one exact dedup over ``(hour, channel, kind, unit)`` then a count per
    kind gives both distinct counts from a single stateful pass.
    """
    hour = F.window("stage_timestamp", "1 hour").start
    units = F.array(
        F.struct(F.lit("event").alias("kind"), F.col("event_id").cast("string").alias("unit")),
        F.when(
            F.col("stage") == "session_start",
            F.struct(F.lit("session").alias("kind"), F.col("session_id").alias("unit")),
        ),
    )
    exploded = events.select(
        hour.alias("window_start"), "channel_id", F.explode(units).alias("u")
    ).where(F.col("u").isNotNull())
    distinct_units = exploded.select("window_start", "channel_id", "u.kind", "u.unit").dropDuplicates()
    return distinct_units.groupBy("window_start", "channel_id").agg(
        F.count_if(F.col("kind") == "event").alias("events"),
        F.count_if(F.col("kind") == "session").alias("session_starts"),
    )


def streaming_hourly_sessions_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time windows of events and session starts per channel, from the stream."""
    result = hourly_sessions_by_channel(table_stream(spark, tables_dir, "web_events"))
    schema = "window_start timestamp_ntz, channel_id int, events bigint, session_starts bigint"
    return _run_complete(spark, result, "hourly_sessions", schema)


# Cart abandonment alerts -------------------------------------------------------

ALERT_SCHEMA = "session_id string, channel_id int, cart_time timestamp_ntz"
TIMES_SCHEMA = "session_id string, cart_time timestamp_ntz, channel_id int, purchase_time timestamp_ntz"


def cart_and_purchase_times(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """What the alert rule needs of a batch: each session's first cart and a few purchase times.

    Of the purchases in half an hour, the first and the last answer for any 30-minute window, so a busy
    session adds little. Summaries of different batches can simply be put together. ``keys`` are further
    columns by which events are summarised apart.
    """
    # Ties on the cart time go to the smallest channel id, NULL last.
    first = F.min_by("channel_id", F.struct("stage_timestamp", F.coalesce("channel_id", F.lit(2**31 - 1))))
    carts = (
        events.where(F.col("stage") == "add_to_cart")
        .groupBy("session_id", *keys)
        .agg(F.min("stage_timestamp").alias("cart_time"), first.alias("channel_id"))
        .withColumn("purchase_time", F.lit(None).cast("timestamp_ntz"))
    )
    purchases = (
        events.where(F.col("stage") == "purchase")
        .groupBy("session_id", *keys, F.window("stage_timestamp", "30 minutes").alias("half_hour"))
        .agg(F.min("stage_timestamp").alias("first"), F.max("stage_timestamp").alias("last"))
        .select(
            "session_id",
            *keys,
            F.lit(None).cast("timestamp_ntz").alias("cart_time"),
            F.lit(None).cast("int").alias("channel_id"),
            F.explode(F.array_distinct(F.array("first", "last"))).alias("purchase_time"),
        )
    )
    return carts.unionByName(purchases)


def abandoned_carts(times: DataFrame) -> DataFrame:
    """Sessions whose first cart saw no purchase from then to 30 minutes later."""
    first = F.min_by("channel_id", F.struct("cart_time", F.coalesce("channel_id", F.lit(2**31 - 1))))
    carts = (
        times.where("cart_time is not null")
        .groupBy("session_id")
        .agg(first.alias("channel_id"), F.min("cart_time").alias("cart_time"))
    )
    purchases = times.where("purchase_time is not null").select("session_id", "purchase_time")
    in_time = F.col("purchase_time").between(F.col("cart_time"), F.col("cart_time") + F.expr("INTERVAL 30 MINUTES"))
    bought = carts.join(purchases, "session_id").where(in_time).select("session_id").distinct()
    return carts.join(bought, "session_id", "left_anti")


def _alert_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    spark = batch.sparkSession
    write_batch_partition(cart_and_purchase_times(batch), f"{target}/times", batch_id)
    times = read_batches(spark, f"{target}/times", TIMES_SCHEMA)
    latest = times.select(F.max(F.greatest("cart_time", "purchase_time"))).scalar()
    alerts = abandoned_carts(times).where(F.col("cart_time") + F.expr("INTERVAL 30 MINUTES") < latest)
    if path_exists(spark, f"{target}/alerts"):
        # a batch that runs again replaces its own alerts, but repeats none of the others
        sent = spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(f"{target}/alerts")
        sent = sent.where(F.col("batch_id") != batch_id).select("session_id")
        alerts = alerts.join(sent, "session_id", "left_anti")
    write_batch_partition(alerts, f"{target}/alerts", batch_id)


def start_cart_alerts(events: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the alert stream: each session is alerted once, in the batch that closes its 30 minutes.

    ``target``/alerts has the alerts as they were sent, one partition per batch. Purchases that land
    later can't call an alert back, but they count in ``alerts_at_end_of_input``, however late they are.
    """
    writer = events.writeStream.foreachBatch(lambda batch, i: _alert_batch(batch, target, i)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alerts_at_end_of_input(spark: SparkSession, target: str) -> DataFrame:
    """Abandoned carts by all events that have landed, late ones included."""
    return abandoned_carts(read_batches(spark, f"{target}/times", TIMES_SCHEMA))


def streaming_cart_abandonment_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for sessions that added to cart and bought nothing within 30 minutes."""
    run = run_folder(spark, "cart_alerts")
    run_until_caught_up(start_cart_alerts(table_stream(spark, tables_dir, "web_events"), f"{run}/found", f"{run}/checkpoint"))
    return alerts_at_end_of_input(spark, f"{run}/found")
