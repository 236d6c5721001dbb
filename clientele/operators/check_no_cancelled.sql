SELECT 'excluded_values' AS "check", 'silver_orders_active' AS table_name, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status = 'CANCELLED') AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE order_status = 'CANCELLED') AS BIGINT) = 0 AS passed FROM silver_orders_active
