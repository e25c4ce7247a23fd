-- Session conversion by hour of the session's earliest event.
WITH s AS (
  SELECT session_id, hour(min(stage_timestamp)) AS h, bool_or(stage = 'purchase') AS bought FROM web_events GROUP BY 1
), r AS (
  SELECT h, count(*) AS sessions, count(*) FILTER (WHERE bought) AS converted FROM s GROUP BY 1
)
SELECT h AS hour_of_day, sessions, converted, ((20000 * converted + sessions) // (2 * sessions)) / 100.0 AS conversion_pct
FROM r ORDER BY 1
