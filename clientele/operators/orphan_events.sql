SELECT e.* FROM silver_web_events e
WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = e.customer_id)
