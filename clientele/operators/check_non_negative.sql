SELECT 'non_negative' AS "check", 'silver_orders' AS table_name, 'order_amount' AS column_name, CAST(count(*) FILTER (WHERE order_amount < 0) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE order_amount < 0) AS BIGINT) = 0 AS passed FROM silver_orders
UNION ALL
SELECT 'non_negative' AS "check", 'gold_customer_orders' AS table_name, 'total_spend' AS column_name, CAST(count(*) FILTER (WHERE total_spend < 0) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE total_spend < 0) AS BIGINT) = 0 AS passed FROM gold_customer_orders
UNION ALL
SELECT 'non_negative' AS "check", 'gold_customer_support' AS table_name, 'open_tickets_count,resolved_tickets_count,closed_tickets_count' AS column_name, CAST(count(*) FILTER (WHERE open_tickets_count < 0 OR resolved_tickets_count < 0 OR closed_tickets_count < 0) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE open_tickets_count < 0 OR resolved_tickets_count < 0 OR closed_tickets_count < 0) AS BIGINT) = 0 AS passed FROM gold_customer_support
UNION ALL
SELECT 'non_negative' AS "check", 'customer_overview' AS table_name, 'total_spend,total_orders,average_order_value' AS column_name, CAST(count(*) FILTER (WHERE total_spend < 0 OR total_orders < 0 OR average_order_value < 0) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE total_spend < 0 OR total_orders < 0 OR average_order_value < 0) AS BIGINT) = 0 AS passed FROM customer_overview
