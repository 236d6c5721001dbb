SELECT 'row_count' AS "check", 'bronze_customers' AS table_name, '' AS column_name, CAST(abs(count(*) - (SELECT count(*) FROM customers)) AS BIGINT) AS violations, CAST(abs(count(*) - (SELECT count(*) FROM customers)) AS BIGINT) = 0 AS passed FROM customers
UNION ALL
SELECT 'row_count' AS "check", 'bronze_orders' AS table_name, '' AS column_name, CAST(abs(count(*) - (SELECT count(*) FROM customer_orders)) AS BIGINT) AS violations, CAST(abs(count(*) - (SELECT count(*) FROM customer_orders)) AS BIGINT) = 0 AS passed FROM customer_orders
UNION ALL
SELECT 'row_count' AS "check", 'bronze_payments' AS table_name, '' AS column_name, CAST(abs(count(*) - (SELECT count(*) FROM payments)) AS BIGINT) AS violations, CAST(abs(count(*) - (SELECT count(*) FROM payments)) AS BIGINT) = 0 AS passed FROM payments
UNION ALL
SELECT 'row_count' AS "check", 'bronze_customer_support' AS table_name, '' AS column_name, CAST(abs(count(*) - (SELECT count(*) FROM support_tickets)) AS BIGINT) AS violations, CAST(abs(count(*) - (SELECT count(*) FROM support_tickets)) AS BIGINT) = 0 AS passed FROM support_tickets
UNION ALL
SELECT 'row_count' AS "check", 'bronze_web_events' AS table_name, '' AS column_name, CAST(abs(count(*) - (SELECT count(*) FROM web_events)) AS BIGINT) AS violations, CAST(abs(count(*) - (SELECT count(*) FROM web_events)) AS BIGINT) = 0 AS passed FROM web_events
UNION ALL
SELECT 'row_count' AS "check", 'silver_customers_dedup' AS table_name, '' AS column_name, CAST(greatest(count(*) - (SELECT count(*) FROM customers), 0) AS BIGINT) AS violations, CAST(greatest(count(*) - (SELECT count(*) FROM customers), 0) AS BIGINT) = 0 AS passed FROM silver_customers_dedup
UNION ALL
SELECT 'row_count' AS "check", 'customer_overview' AS table_name, '' AS column_name, CAST(abs(count(*) - (SELECT count(*) FROM silver_customers_dedup)) AS BIGINT) AS violations, CAST(abs(count(*) - (SELECT count(*) FROM silver_customers_dedup)) AS BIGINT) = 0 AS passed FROM customer_overview
