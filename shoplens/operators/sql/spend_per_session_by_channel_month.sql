-- Spend per session per channel and month next to the listed cost per session.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1
), valid AS (
  SELECT * FROM cur WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
), cust AS (
  SELECT DISTINCT customer_id, customer_unique_id AS user_key, customer_state FROM shop_customers
), pay AS (
  SELECT order_id, sum(payment_value) AS payment, count(*) AS payment_rows, count(payment_value) AS paid FROM (
    SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_value FROM order_payments)
  GROUP BY 1
), vo AS (
  SELECT v.order_id, v.customer_id, v.channel_id, v.order_purchase_timestamp AS ts, strftime(v.order_purchase_timestamp, '%Y-%m') AS ym, p.payment
  FROM valid v LEFT JOIN pay p USING (order_id)
), spend AS (
  SELECT channel_id, strftime(spend_date, '%Y-%m') AS ym, coalesce(sum(spend_amount), 0) AS spend_amount FROM (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY reported_at DESC) AS rn FROM ad_spend) WHERE rn = 1)
  GROUP BY 1, 2
)
, k AS (SELECT e.session_id, e.stage_timestamp, c.channel_id, c.channel_name, c.avg_cost_per_session FROM web_events e JOIN channels c USING (channel_id)),
sm AS (SELECT session_id, strftime(min(stage_timestamp), '%Y-%m') AS ym FROM k GROUP BY 1),
n AS (SELECT channel_id, channel_name, avg_cost_per_session, ym, count(DISTINCT session_id) AS sessions FROM k JOIN sm USING (session_id) GROUP BY ALL)
SELECT channel_name, n.ym AS year_month, sessions, s.spend_amount,
       CASE WHEN s.spend_amount IS NULL THEN NULL ELSE ((2 * CAST(round(s.spend_amount * 100) AS HUGEINT) + sessions) // (2 * sessions)) / 100.0 END AS spend_per_session,
       avg_cost_per_session AS list_cost_per_session
FROM n LEFT JOIN spend s USING (channel_id, ym)
