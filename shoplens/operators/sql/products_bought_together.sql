-- Product pairs of valid orders with their lift.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), held AS (
  SELECT DISTINCT order_id, product_id FROM order_lines JOIN cur USING (order_id)
  WHERE order_status NOT IN ('canceled', 'unavailable')
), holders AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
  orders_together * (SELECT count(DISTINCT order_id) FROM held) / (x.n * y.n)::DOUBLE AS lift
FROM pairs JOIN holders x ON x.product_id = product_a JOIN holders y ON y.product_id = product_b
