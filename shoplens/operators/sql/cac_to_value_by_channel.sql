-- All-time spend per acquired person against their mean 180-day revenue, per channel.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1
), valid AS (
  SELECT * FROM cur WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
), cust AS (
  SELECT DISTINCT customer_id, customer_unique_id AS user_key, customer_state FROM shop_customers
), pay AS (
  SELECT order_id, sum(payment_value) AS payment FROM (
    SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_value FROM order_payments)
  GROUP BY 1
), po AS (
  SELECT v.order_id, c.user_key, CAST(v.order_purchase_timestamp AS DATE) AS d, v.channel_id, p.payment
  FROM valid v JOIN cust c USING (customer_id) LEFT JOIN pay p USING (order_id)
), seq AS (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY d, order_id) AS rn,
         lead(d) OVER (PARTITION BY user_key ORDER BY d, order_id) AS nd
  FROM po
), ret AS (
  SELECT f.user_key, f.channel_id, f.d AS first_order_date, s.d AS second_order_date,
         CASE WHEN s.d IS NOT NULL AND s.d <= f.d + INTERVAL 180 DAY THEN 0 ELSE 1 END AS is_churned_180d,
         CASE WHEN s.d IS NOT NULL AND s.d <= f.d + INTERVAL 180 DAY THEN 1 ELSE 0 END AS is_repeat_180d
  FROM seq f LEFT JOIN seq s ON s.user_key = f.user_key AND s.rn = 2
  WHERE f.rn = 1 AND f.d <= (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM valid) - INTERVAL 180 DAY
), val AS (
  SELECT r.user_key, r.channel_id, r.first_order_date, CAST(date_trunc('month', r.first_order_date) AS DATE) AS cohort_month,
         r.second_order_date, r.is_repeat_180d, r.is_churned_180d,
         CAST(r.second_order_date - r.first_order_date AS INTEGER) AS days_to_second_order,
         count(DISTINCT po.order_id) AS orders_180d, coalesce(sum(po.payment), 0) AS revenue_180d
  FROM ret r LEFT JOIN po ON po.user_key = r.user_key AND po.d BETWEEN r.first_order_date AND r.first_order_date + INTERVAL 180 DAY
  GROUP BY ALL
)
, spend AS (
  SELECT channel_id, strftime(spend_date, '%Y-%m') AS ym, coalesce(sum(spend_amount), 0) AS spend_amount FROM (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY reported_at DESC) AS rn FROM ad_spend) WHERE rn = 1)
  GROUP BY 1, 2
), a AS (
  SELECT channel_id, count(*) AS n, CAST(round(sum(revenue_180d) * 100) AS HUGEINT) AS rc FROM val WHERE channel_id IS NOT NULL GROUP BY 1
), s AS (SELECT channel_id, sum(spend_amount) AS total_spend FROM spend GROUP BY 1),
j AS (
  SELECT ch.channel_name, a.n, coalesce(s.total_spend, 0) AS total_spend,
         ((2 * CAST(round(coalesce(s.total_spend, 0) * 100) AS HUGEINT) + a.n) // (2 * a.n)) AS cac_c,
         ((2 * a.rc + a.n) // (2 * a.n)) AS avg_c
  FROM a JOIN channels ch USING (channel_id) LEFT JOIN s USING (channel_id)
)
SELECT channel_name, n AS acquired, total_spend, cac_c / 100.0 AS cac, avg_c / 100.0 AS avg_revenue_180d,
       CASE WHEN cac_c = 0 THEN NULL ELSE ((200 * avg_c + cac_c) // (2 * cac_c)) / 100.0 END AS value_to_cac
FROM j
