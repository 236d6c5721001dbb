SELECT 'customers' AS table_name, 'customer_status' AS column_name, CAST(count(customer_status) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE upper(trim(customer_status)) NOT IN ('ACTIVE', 'INACTIVE')) AS BIGINT) AS n_invalid FROM customers
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_status' AS column_name, CAST(count(order_status) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE upper(trim(order_status)) NOT IN ('COMPLETED', 'DELIVERED', 'CANCELLED', 'PENDING')) AS BIGINT) AS n_invalid FROM customer_orders
UNION ALL
SELECT 'payments' AS table_name, 'payment_status' AS column_name, CAST(count(payment_status) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE upper(trim(payment_status)) NOT IN ('SUCCESS', 'FAILED', 'REFUNDED')) AS BIGINT) AS n_invalid FROM payments
UNION ALL
SELECT 'support_tickets' AS table_name, 'category' AS column_name, CAST(count(category) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE upper(trim(category)) NOT IN ('ACCOUNT', 'PAYMENT', 'PRODUCT', 'DELIVERY')) AS BIGINT) AS n_invalid FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_status' AS column_name, CAST(count(ticket_status) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE upper(trim(ticket_status)) NOT IN ('OPEN', 'RESOLVED', 'CLOSED')) AS BIGINT) AS n_invalid FROM support_tickets
UNION ALL
SELECT 'web_events' AS table_name, 'event_type' AS column_name, CAST(count(event_type) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE upper(trim(event_type)) NOT IN ('PAGE_VIEW', 'PRODUCT_VIEW', 'LOGIN', 'CART', 'SEARCH')) AS BIGINT) AS n_invalid FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'channel' AS column_name, CAST(count(channel) AS BIGINT) AS n_values, CAST(count(*) FILTER (WHERE upper(trim(channel)) NOT IN ('WEB', 'MOBILE', 'EMAIL')) AS BIGINT) AS n_invalid FROM web_events
UNION ALL
SELECT 'customer_orders', 'order_amount', count(order_amount), count(*) FILTER (WHERE order_amount < 0) FROM customer_orders
UNION ALL
SELECT 'payments', 'payment_amount', count(payment_amount), count(*) FILTER (WHERE payment_amount < 0) FROM payments
