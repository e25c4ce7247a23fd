-- Orders per current status (NULL a group) after the whole snapshot stream.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders) WHERE rn = 1
)
SELECT order_status, count(*) AS orders FROM cur GROUP BY 1
