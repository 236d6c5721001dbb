SELECT t.* FROM silver_customer_support t
WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = t.customer_id)
