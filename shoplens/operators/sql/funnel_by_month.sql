-- Sessions per stage per month of session start, as a share of that month's starting sessions.
WITH sm AS (
  SELECT session_id, strftime(min(stage_timestamp), '%Y-%m') AS ym FROM web_events GROUP BY 1
), r AS (
  SELECT sm.ym, e.stage, e.stage_order, count(DISTINCT e.session_id) AS n
  FROM web_events e JOIN sm USING (session_id) GROUP BY 1, 2, 3
), t AS (
  SELECT *, sum(CASE WHEN stage = 'session_start' THEN n END) OVER (PARTITION BY ym) AS starts FROM r
)
SELECT ym AS year_month, stage, stage_order, n AS sessions_reached,
       CASE WHEN starts > 0 THEN ((20000 * n + starts) // (2 * starts)) / 100.0 END AS pct_of_starts
FROM t
