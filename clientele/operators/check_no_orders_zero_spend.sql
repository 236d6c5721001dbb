SELECT 'implies' AS "check", 'customer_overview' AS table_name, 'total_orders,total_spend,average_order_value' AS column_name, CAST(count(*) FILTER (WHERE total_orders = 0 AND (total_spend <> 0 OR average_order_value <> 0)) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE total_orders = 0 AND (total_spend <> 0 OR average_order_value <> 0)) AS BIGINT) = 0 AS passed FROM customer_overview
