-- Each order's current state with person, channel, date key and total payments.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1
), cust AS (SELECT DISTINCT customer_id, customer_unique_id AS user_key FROM shop_customers),
pay AS (
  SELECT order_id, sum(payment_value) AS payment FROM (
    SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1
)
SELECT cur.order_id, c.user_key, cur.channel_id, CAST(strftime(cur.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
       cur.order_status, p.payment AS total_payment_value
FROM cur LEFT JOIN cust c USING (customer_id) LEFT JOIN pay p USING (order_id)
