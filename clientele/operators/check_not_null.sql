SELECT 'not_null' AS "check", 'silver_customers_dedup' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) = 0 AS passed FROM silver_customers_dedup
UNION ALL
SELECT 'not_null' AS "check", 'silver_customers_dedup' AS table_name, 'phone' AS column_name, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) = 0 AS passed FROM silver_customers_dedup
UNION ALL
SELECT 'not_null' AS "check", 'customer_overview' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) = 0 AS passed FROM customer_overview
UNION ALL
SELECT 'not_null' AS "check", 'customer_overview' AS table_name, 'customer_activity_status' AS column_name, CAST(count(*) FILTER (WHERE customer_activity_status IS NULL) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE customer_activity_status IS NULL) AS BIGINT) = 0 AS passed FROM customer_overview
