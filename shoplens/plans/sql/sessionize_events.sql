-- Visits: a session's events cut wherever more than 30 minutes pass between two of them.
WITH marked AS (
  SELECT *, coalesce(stage_timestamp > INTERVAL 30 MINUTE + lag(stage_timestamp) OVER w, true)::INT AS starts
  FROM web_events WINDOW w AS (PARTITION BY session_id ORDER BY stage_timestamp)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY stage_timestamp)::BIGINT AS visit_no FROM marked
)
SELECT session_id, visit_no, min(channel_id) AS channel_id, min(stage_timestamp) AS started_at,
  max(stage_timestamp) AS ended_at, count(DISTINCT event_id) AS events, max(stage_order) AS last_stage_order,
  bool_or(stage = 'purchase') AS has_purchase,
  (SELECT max(stage_timestamp) FROM web_events) <= max(stage_timestamp) + INTERVAL 30 MINUTE AS is_open
FROM numbered GROUP BY 1, 2
