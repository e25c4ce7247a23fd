-- Sessions, purchases and conversion per channel and month of session start (known channels only).
WITH k AS (
  SELECT e.*, c.channel_name FROM web_events e JOIN channels c USING (channel_id)
), sm AS (
  SELECT session_id, strftime(min(stage_timestamp), '%Y-%m') AS ym FROM k GROUP BY 1
), r AS (
  SELECT k.channel_name, sm.ym,
         count(DISTINCT CASE WHEN stage = 'session_start' THEN k.session_id END) AS sessions,
         count(DISTINCT CASE WHEN stage = 'purchase' THEN k.session_id END) AS purchases
  FROM k JOIN sm USING (session_id) GROUP BY 1, 2
)
SELECT channel_name, ym AS year_month, sessions, purchases,
       CASE WHEN sessions > 0 THEN ((20000 * purchases + sessions) // (2 * sessions)) / 100.0 END AS conversion_pct
FROM r
