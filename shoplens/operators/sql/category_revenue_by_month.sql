-- Item revenue, units and orders per category and month, valid orders only.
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
, lines AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, price FROM order_lines),
prod AS (
  SELECT p.product_id, coalesce(n.category_name_english, p.product_category_name) AS category_name
  FROM catalog_products p LEFT JOIN category_names n ON n.category_name = p.product_category_name
)
SELECT category_name, ym AS year_month, count(*) AS units, count(DISTINCT order_id) AS orders, sum(price) AS revenue
FROM lines JOIN vo USING (order_id) JOIN prod USING (product_id) GROUP BY 1, 2
