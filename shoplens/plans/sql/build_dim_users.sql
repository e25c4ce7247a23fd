-- One row per person: first order time over all statuses and that order's stored state.
WITH cust AS (SELECT DISTINCT customer_id, customer_unique_id AS user_key, customer_state FROM shop_customers),
o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders),
r AS (
  SELECT c.user_key, c.customer_state, o.order_purchase_timestamp,
         row_number() OVER (PARTITION BY c.user_key ORDER BY o.order_purchase_timestamp, o.order_id) AS k
  FROM o JOIN cust c USING (customer_id)
)
SELECT user_key, customer_state, order_purchase_timestamp AS first_order_date FROM r WHERE k = 1
