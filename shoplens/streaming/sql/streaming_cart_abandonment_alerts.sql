-- Sessions whose earliest add-to-cart has no purchase in the 30 minutes after it.
WITH r AS (
  SELECT session_id, channel_id, stage_timestamp AS cart_time,
         row_number() OVER (PARTITION BY session_id ORDER BY stage_timestamp, channel_id NULLS LAST) AS k
  FROM web_events WHERE stage = 'add_to_cart'
), c AS (SELECT session_id, channel_id, cart_time FROM r WHERE k = 1)
SELECT c.session_id, c.channel_id, c.cart_time FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM web_events p WHERE p.session_id = c.session_id AND p.stage = 'purchase'
    AND p.stage_timestamp BETWEEN c.cart_time AND c.cart_time + INTERVAL 30 MINUTE)
