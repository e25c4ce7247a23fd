-- Share of delivered valid orders that arrived after the estimated date, per customer state and month.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1
), cust AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers),
d AS (
  SELECT c.customer_state, strftime(cur.order_purchase_timestamp, '%Y-%m') AS ym,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late
  FROM cur JOIN cust c USING (customer_id)
  WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND order_delivered_customer_date IS NOT NULL
), g AS (SELECT customer_state, ym, count(*) AS n, count(*) FILTER (WHERE late) AS l FROM d GROUP BY 1, 2)
SELECT customer_state, ym AS year_month, n AS delivered_orders, l AS late_orders, ((20000 * l + n) // (2 * n)) / 100.0 AS late_pct FROM g
