SELECT 'ordered' AS "check", 'customer_overview' AS table_name, 'first_order_date,last_order_date' AS column_name, CAST(count(*) FILTER (WHERE first_order_date > last_order_date) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE first_order_date > last_order_date) AS BIGINT) = 0 AS passed FROM customer_overview
