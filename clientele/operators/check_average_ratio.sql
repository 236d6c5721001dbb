SELECT 'ratio' AS "check", 'gold_customer_orders' AS table_name, 'average_order_value' AS column_name, CAST(count(*) FILTER (WHERE total_orders > 0 AND abs(average_order_value - total_spend / total_orders) > 0.01) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE total_orders > 0 AND abs(average_order_value - total_spend / total_orders) > 0.01) AS BIGINT) = 0 AS passed FROM gold_customer_orders
