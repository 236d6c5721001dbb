SELECT 'orders_with_unknown_customer' AS measure, CAST(count(*) AS BIGINT) AS value FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'tickets_with_unknown_customer', count(*) FROM silver_customer_support t
WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = t.customer_id)
UNION ALL
SELECT 'null_customer_ids', count(*) FROM silver_customers_dedup WHERE customer_id IS NULL
UNION ALL
SELECT 'repeated_customer_ids', count(*) FROM (SELECT customer_id FROM silver_customers_dedup GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'negative_order_amounts', count(*) FROM silver_orders WHERE order_amount < 0
