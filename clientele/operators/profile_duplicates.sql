SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'customer_orders' AS table_name, CAST((SELECT count(*) FROM customer_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_orders)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'payments' AS table_name, CAST((SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'support_tickets' AS table_name, CAST((SELECT count(*) FROM support_tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'web_events' AS table_name, CAST((SELECT count(*) FROM web_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events)) AS BIGINT) AS n_duplicates
