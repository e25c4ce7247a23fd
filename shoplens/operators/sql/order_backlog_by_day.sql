-- Orders under way at the end of each day, by looking at every order for every day.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM shop_orders
), seen AS (
  SELECT day, order_id, max_by(row(order_status, order_purchase_timestamp, order_estimated_delivery_date), updated_at) AS s
  FROM days JOIN shop_orders ON updated_at < day + INTERVAL 1 DAY GROUP BY ALL
), state AS (
  SELECT day, s[1] AS order_status, s[2]::DATE AS bought, s[3]::DATE AS due FROM seen
)
SELECT day, order_status, count(*) AS open_orders, count(*) FILTER (due < day) AS overdue_orders,
       avg(day - bought) AS mean_age_days
FROM state WHERE order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable')
GROUP BY ALL
