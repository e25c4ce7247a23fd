-- Valid current orders and their payments per order date after the whole snapshot stream.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1
)
, pay AS (
  SELECT order_id, sum(payment_value) AS payment FROM (
    SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1
)
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(*) AS orders, coalesce(sum(payment), 0) AS revenue
FROM cur LEFT JOIN pay USING (order_id)
WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') GROUP BY 1
