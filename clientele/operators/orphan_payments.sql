SELECT p.* FROM silver_payments p
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = p.order_id)
