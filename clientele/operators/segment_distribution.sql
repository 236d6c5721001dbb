SELECT l.customer_segment, CAST(count(o.customer_segment) AS BIGINT) AS n_customers
FROM (VALUES ('VIP'), ('HIGH_VALUE'), ('FREQUENT'), ('REGULAR'), ('OCCASIONAL')) l(customer_segment)
LEFT JOIN customer_overview o ON o.customer_segment = l.customer_segment
GROUP BY l.customer_segment
