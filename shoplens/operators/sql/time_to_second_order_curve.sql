-- Share of customers without a second order by days since the first, per channel of the first order.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), persons AS (SELECT DISTINCT customer_id, customer_unique_id AS person FROM shop_customers), placed AS (
  SELECT person, channel_id, order_purchase_timestamp::DATE AS day,
    row_number() OVER (PARTITION BY person ORDER BY order_purchase_timestamp::DATE, order_id) AS n
  FROM cur JOIN persons USING (customer_id) WHERE order_status NOT IN ('canceled', 'unavailable')
), spans AS (
  SELECT f.channel_id, s.day IS NOT NULL AS again,
    (coalesce(s.day, (SELECT max(order_purchase_timestamp)::DATE FROM cur WHERE order_status NOT IN ('canceled', 'unavailable'))) - f.day)::INT AS days
  FROM (SELECT * FROM placed WHERE n = 1) f LEFT JOIN (SELECT * FROM placed WHERE n = 2) s USING (person)
), steps AS (
  SELECT channel_id, days, count(*) FILTER (again) AS second_orders,
    (SELECT count(*) FROM spans o WHERE o.channel_id IS NOT DISTINCT FROM s.channel_id AND o.days >= s.days) AS at_risk
  FROM spans s GROUP BY 1, 2 HAVING count(*) FILTER (again) > 0
)
SELECT channel_id, days, at_risk, second_orders,
  100 * product(1 - second_orders / at_risk) OVER (PARTITION BY channel_id ORDER BY days) AS pct_without_second_order
FROM steps
