SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS BIGINT) AS n_columns FROM customers
UNION ALL SELECT 'customer_orders', count(*), 5 FROM customer_orders
UNION ALL SELECT 'payments', count(*), 5 FROM payments
UNION ALL SELECT 'support_tickets', count(*), 5 FROM support_tickets
UNION ALL SELECT 'web_events', count(*), 5 FROM web_events
