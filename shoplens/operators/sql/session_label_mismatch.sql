-- Sessions whose converted label contradicts their purchase rows.
WITH s AS (
  SELECT session_id,
         CASE WHEN session_id LIKE 'S-%' THEN 'S' WHEN session_id LIKE 'A-%' THEN 'A' ELSE 'other' END AS label,
         bool_or(stage = 'purchase') AS has_purchase, count(DISTINCT event_id) AS rows
  FROM web_events GROUP BY 1
)
SELECT * FROM s WHERE (label = 'S' AND NOT has_purchase) OR (label <> 'S' AND has_purchase)
