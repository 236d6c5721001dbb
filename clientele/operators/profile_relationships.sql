SELECT 'customer_orders.customer_id->customers.customer_id' AS relationship, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys
FROM customer_orders
UNION ALL
SELECT 'support_tickets.customer_id->customers.customer_id' AS relationship, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys
FROM support_tickets
UNION ALL
SELECT 'web_events.customer_id->customers.customer_id' AS relationship, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys
FROM web_events
UNION ALL
SELECT 'payments.order_id->customer_orders.order_id' AS relationship, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_keys
FROM payments
