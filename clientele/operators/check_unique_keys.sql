SELECT 'unique' AS "check", 'silver_customers_dedup' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) = 0 AS passed FROM (SELECT customer_id FROM silver_customers_dedup GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique' AS "check", 'silver_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) = 0 AS passed FROM (SELECT order_id FROM silver_orders GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique' AS "check", 'gold_customer_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) = 0 AS passed FROM (SELECT customer_id FROM gold_customer_orders GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique' AS "check", 'gold_customer_engagement' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) = 0 AS passed FROM (SELECT customer_id FROM gold_customer_engagement GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique' AS "check", 'customer_overview' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) = 0 AS passed FROM (SELECT customer_id FROM customer_overview GROUP BY customer_id HAVING count(*) > 1)
