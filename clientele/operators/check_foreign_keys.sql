SELECT 'foreign_key' AS "check", 'silver_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = x.customer_id)) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = x.customer_id)) AS BIGINT) = 0 AS passed FROM silver_orders x
UNION ALL
SELECT 'foreign_key' AS "check", 'silver_customer_support' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = x.customer_id)) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = x.customer_id)) AS BIGINT) = 0 AS passed FROM silver_customer_support x
UNION ALL
SELECT 'foreign_key' AS "check", 'silver_web_events' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = x.customer_id)) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers_dedup c WHERE c.customer_id = x.customer_id)) AS BIGINT) = 0 AS passed FROM silver_web_events x
