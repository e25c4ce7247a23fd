-- From item revenue of all orders to payments of valid orders, per month of purchase.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines), per_order AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
    coalesce(order_status NOT IN ('canceled', 'unavailable'), false) AS valid,
    coalesce((SELECT sum(price) FROM lines l WHERE l.order_id = cur.order_id), 0) AS items,
    coalesce((SELECT sum(freight_value) FROM lines l WHERE l.order_id = cur.order_id), 0) AS shipping,
    (SELECT sum(payment_value) FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) p
     WHERE p.order_id = cur.order_id) AS paid
  FROM cur
), sums AS (
  SELECT year_month, sum(items) AS item_revenue,
    coalesce(sum(items) FILTER (NOT valid), 0) AS invalid_items,
    coalesce(sum(shipping) FILTER (valid), 0) AS freight,
    coalesce(sum(items + shipping) FILTER (valid AND paid IS NULL), 0) AS unpaid,
    coalesce(sum(paid) FILTER (valid), 0) AS payment_revenue
  FROM per_order GROUP BY 1
)
SELECT *, payment_revenue - (item_revenue - invalid_items + freight - unpaid) AS unexplained FROM sums ORDER BY 1
