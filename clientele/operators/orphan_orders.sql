SELECT o.* FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = o.customer_id)
