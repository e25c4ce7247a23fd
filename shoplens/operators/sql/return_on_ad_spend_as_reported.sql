-- Return on ad spend at each month's end, worked out anew for every month from the rows known then and from all rows.
WITH span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS d FROM shop_orders
    UNION ALL SELECT date_trunc('month', spend_date)::DATE FROM ad_spend)
), months AS (
  SELECT CAST(m AS DATE) AS m, CAST(m + INTERVAL 1 MONTH AS DATE) AS after, known
  FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span), (VALUES ('reported'), ('now')) k(known)
), pay AS (
  SELECT order_id, sum(payment_value) AS payment FROM (
    SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_value FROM order_payments)
  GROUP BY 1
), orders AS (
  SELECT m, known, order_id, max_by(row(order_status, channel_id), updated_at) AS s
  FROM months JOIN shop_orders ON order_purchase_timestamp < after AND (known = 'now' OR updated_at < after) GROUP BY ALL
), revenue AS (
  SELECT m, known, s[2] AS channel_id, sum(payment) AS revenue FROM orders LEFT JOIN pay USING (order_id)
  WHERE s[1] NOT IN ('canceled', 'unavailable') AND s[2] IS NOT NULL GROUP BY ALL
), reports AS (
  SELECT m, known, spend_date, campaign_id, max_by(row(channel_id, spend_amount), reported_at) AS s
  FROM months JOIN ad_spend ON spend_date < after AND (known = 'now' OR reported_at < after) GROUP BY ALL
), spend AS (
  SELECT m, known, s[1] AS channel_id, coalesce(sum(s[2]), 0) AS spend FROM reports GROUP BY ALL
), reading AS (
  SELECT m, known, channel_name, revenue, spend, CAST(revenue * 100 AS HUGEINT) AS rc, CAST(spend * 100 AS HUGEINT) AS sc
  FROM revenue JOIN spend USING (m, known, channel_id) JOIN channels USING (channel_id)
), rated AS (
  SELECT m, known, channel_name, revenue, spend, CASE WHEN sc > 0 THEN ((200 * rc + sc) // (2 * sc)) / 100.0 END AS roas FROM reading
)
SELECT strftime(m, '%Y-%m') AS year_month, channel_name,
       r.revenue AS revenue_reported, r.spend AS spend_reported, r.roas AS roas_reported,
       n.revenue AS revenue_now, n.spend AS spend_now, n.roas AS roas_now
FROM (SELECT * FROM rated WHERE known = 'reported') r FULL JOIN (SELECT * FROM rated WHERE known = 'now') n USING (m, channel_name)
ORDER BY 1, 2
