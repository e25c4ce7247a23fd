-- Orders, revenue, cancellations and late handovers per seller.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines), joined AS (
  SELECT l.seller_id, l.order_id, l.price, c.order_status AS status, c.order_delivered_carrier_date AS handed,
    min(l.shipping_limit_date) OVER (PARTITION BY l.order_id, l.seller_id) AS ship_by,
    coalesce(c.order_status NOT IN ('canceled', 'unavailable'), false) AS valid
  FROM lines l JOIN cur c USING (order_id)
), counts AS (
  SELECT seller_id, count(DISTINCT order_id) FILTER (valid) AS orders,
    coalesce(sum(price) FILTER (valid), 0) AS revenue,
    count(DISTINCT order_id) FILTER (status IN ('canceled', 'unavailable')) AS canceled_orders,
    count(DISTINCT order_id) FILTER (valid AND handed IS NOT NULL) AS handed_over_orders,
    count(DISTINCT order_id) FILTER (valid AND handed > ship_by) AS late_orders
  FROM joined GROUP BY 1
)
SELECT *, CASE WHEN handed_over_orders > 0
  THEN ((20000 * late_orders + handed_over_orders) // (2 * handed_over_orders)) / 100 END AS late_pct
FROM counts
