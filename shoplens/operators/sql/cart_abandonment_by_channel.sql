-- Cart sessions per channel, and those of them without a purchase row on any channel.
WITH r AS (
  SELECT channel_name, count(DISTINCT session_id) AS cart_sessions,
         count(DISTINCT session_id) FILTER (session_id NOT IN (SELECT session_id FROM web_events WHERE stage = 'purchase'))
           AS abandoned_sessions
  FROM web_events JOIN channels USING (channel_id) WHERE stage = 'add_to_cart' GROUP BY 1
)
SELECT channel_name, cart_sessions, abandoned_sessions,
       ((20000 * abandoned_sessions + cart_sessions) // (2 * cart_sessions)) / 100.0 AS abandonment_pct
FROM r
