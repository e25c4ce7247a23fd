-- Each channel's share of all spend against its share of valid-order revenue.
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
, r AS (SELECT channel_id, sum(payment) AS revenue FROM vo WHERE channel_id IS NOT NULL GROUP BY 1),
s AS (SELECT channel_id, sum(spend_amount) AS spend FROM spend GROUP BY 1),
j AS (
  SELECT ch.channel_name, coalesce(s.spend, 0) AS spend, coalesce(r.revenue, 0) AS revenue
  FROM channels ch LEFT JOIN r USING (channel_id) LEFT JOIN s USING (channel_id)
), t AS (
  SELECT *, CAST(round(spend * 100) AS HUGEINT) AS sc, CAST(round(sum(spend) OVER () * 100) AS HUGEINT) AS st,
         CAST(round(revenue * 100) AS HUGEINT) AS rc, CAST(round(sum(revenue) OVER () * 100) AS HUGEINT) AS rt FROM j
)
SELECT channel_name, spend, revenue,
       CASE WHEN st = 0 THEN NULL ELSE ((20000 * sc + st) // (2 * st)) / 100.0 END AS spend_share_pct,
       CASE WHEN rt = 0 THEN NULL ELSE ((20000 * rc + rt) // (2 * rt)) / 100.0 END AS revenue_share_pct
FROM t
