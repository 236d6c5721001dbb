SELECT 'non_empty' AS "check", 'bronze_customers' AS table_name, '' AS column_name, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS passed FROM customers
UNION ALL
SELECT 'non_empty' AS "check", 'bronze_orders' AS table_name, '' AS column_name, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS passed FROM customer_orders
UNION ALL
SELECT 'non_empty' AS "check", 'bronze_payments' AS table_name, '' AS column_name, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS passed FROM payments
UNION ALL
SELECT 'non_empty' AS "check", 'bronze_customer_support' AS table_name, '' AS column_name, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS passed FROM support_tickets
UNION ALL
SELECT 'non_empty' AS "check", 'bronze_web_events' AS table_name, '' AS column_name, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS passed FROM web_events
