SELECT l.customer_activity_status, CAST(count(o.customer_activity_status) AS BIGINT) AS n_customers
FROM (VALUES ('ACTIVE'), ('DORMANT'), ('CHURNED'), ('NO_ACTIVITY')) l(customer_activity_status)
LEFT JOIN customer_overview o ON o.customer_activity_status = l.customer_activity_status
GROUP BY l.customer_activity_status
