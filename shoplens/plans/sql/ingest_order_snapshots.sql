-- Latest valid snapshot per order; rows with an unknown status or an update before purchase are left out.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
  WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
    AND updated_at >= order_purchase_timestamp) WHERE rn = 1
