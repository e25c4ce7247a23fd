-- Each event id once, with the earliest landing time among its copies.
WITH r AS (
  SELECT event_id, session_id, channel_id, stage, stage_order, stage_timestamp,
         min(ingested_at) OVER (PARTITION BY event_id) AS first_ingested_at,
         row_number() OVER (
           PARTITION BY event_id
           ORDER BY ingested_at, session_id, channel_id NULLS FIRST, stage, stage_order, stage_timestamp
         ) AS k
  FROM web_events
)
SELECT event_id, session_id, channel_id, stage, stage_order, stage_timestamp, first_ingested_at FROM r WHERE k = 1
