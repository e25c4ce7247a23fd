-- Share of valid-order payment value by payment type and month.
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
, pr AS (
  SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_type, payment_value FROM order_payments
), m AS (
  SELECT vo.ym, pr.payment_type, count(*) AS payments, coalesce(sum(payment_value), 0) AS value
  FROM pr JOIN vo USING (order_id) GROUP BY 1, 2
), t AS (
  SELECT *, CAST(round(value * 100) AS HUGEINT) AS vc, CAST(round(sum(value) OVER (PARTITION BY ym) * 100) AS HUGEINT) AS tc FROM m
)
SELECT ym AS year_month, payment_type, payments, value,
       CASE WHEN tc = 0 THEN NULL ELSE ((20000 * vc + tc) // (2 * tc)) / 100.0 END AS share_pct
FROM t
