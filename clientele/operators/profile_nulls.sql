SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'registration_date' AS column_name, CAST(count(*) FILTER (WHERE registration_date IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_status' AS column_name, CAST(count(*) FILTER (WHERE customer_status IS NULL) AS BIGINT) AS n_nulls FROM customers
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_nulls FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_nulls FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS n_nulls FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_amount' AS column_name, CAST(count(*) FILTER (WHERE order_amount IS NULL OR isnan(order_amount)) AS BIGINT) AS n_nulls FROM customer_orders
UNION ALL
SELECT 'customer_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS n_nulls FROM customer_orders
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS n_nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_date' AS column_name, CAST(count(*) FILTER (WHERE payment_date IS NULL) AS BIGINT) AS n_nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_amount' AS column_name, CAST(count(*) FILTER (WHERE payment_amount IS NULL OR isnan(payment_amount)) AS BIGINT) AS n_nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_status' AS column_name, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS n_nulls FROM payments
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, CAST(count(*) FILTER (WHERE ticket_id IS NULL) AS BIGINT) AS n_nulls FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_nulls FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_date' AS column_name, CAST(count(*) FILTER (WHERE ticket_date IS NULL) AS BIGINT) AS n_nulls FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS n_nulls FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_status' AS column_name, CAST(count(*) FILTER (WHERE ticket_status IS NULL) AS BIGINT) AS n_nulls FROM support_tickets
UNION ALL
SELECT 'web_events' AS table_name, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS n_nulls FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_nulls FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'event_date' AS column_name, CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) AS n_nulls FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS n_nulls FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS n_nulls FROM web_events
