-- Order snapshots with an unknown status, or updated before the purchase.
SELECT DISTINCT ON (order_id, updated_at) * FROM shop_orders
WHERE order_status IS NULL OR updated_at < order_purchase_timestamp OR order_status NOT IN
  ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
