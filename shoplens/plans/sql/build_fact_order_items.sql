-- Each distinct line of a known order with its person, product and price.
WITH lines AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, price FROM order_lines),
oc AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
cust AS (SELECT DISTINCT customer_id, customer_unique_id AS user_key FROM shop_customers)
SELECT l.order_id, l.order_item_id, c.user_key, l.product_id AS product_key, l.price
FROM lines l JOIN oc USING (order_id) LEFT JOIN cust c USING (customer_id)
