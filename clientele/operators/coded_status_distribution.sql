SELECT l.customer_status, CAST(count(o.customer_status) AS BIGINT) AS n_customers
FROM (VALUES ('ACTIVE'), ('AT_RISK'), ('INACTIVE')) l(customer_status)
LEFT JOIN customer_overview_coded o ON o.customer_status = l.customer_status
GROUP BY l.customer_status
