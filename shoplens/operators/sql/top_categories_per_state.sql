-- Top three categories per state with rank and share of the state's item revenue.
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
oc AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
fo AS (
  SELECT c.user_key, c.customer_state,
         row_number() OVER (PARTITION BY c.user_key ORDER BY o.order_purchase_timestamp, o.order_id) AS k
  FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders) o JOIN cust c USING (customer_id)
), users AS (SELECT user_key, customer_state FROM fo WHERE k = 1),
prod AS (
  SELECT p.product_id, coalesce(n.category_name_english, p.product_category_name) AS category_name
  FROM catalog_products p LEFT JOIN category_names n ON n.category_name = p.product_category_name
), sc AS (
  SELECT u.customer_state, prod.category_name, sum(l.price) AS revenue
  FROM lines l JOIN oc USING (order_id) JOIN cust c USING (customer_id) JOIN users u ON u.user_key = c.user_key
  JOIN prod USING (product_id) GROUP BY 1, 2
)
, t AS (
  SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC, category_name ASC NULLS LAST) AS k,
         CAST(round(revenue * 100) AS HUGEINT) AS rc, CAST(round(sum(revenue) OVER (PARTITION BY customer_state) * 100) AS HUGEINT) AS tc FROM sc
)
SELECT customer_state, CAST(k AS INTEGER) AS rank_in_state, category_name, revenue,
       CASE WHEN tc = 0 THEN NULL ELSE ((20000 * rc + tc) // (2 * tc)) / 100.0 END AS share_pct
FROM t WHERE k <= 3
