-- One row per event id: the delivery that landed first, ties by the other columns.
SELECT event_id, session_id, channel_id, stage, stage_order, stage_timestamp
FROM web_events
QUALIFY row_number() OVER (
  PARTITION BY event_id
  ORDER BY ingested_at, session_id, channel_id NULLS FIRST, stage, stage_order, stage_timestamp
) = 1
