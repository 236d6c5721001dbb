SELECT s.customer_segment, a.customer_activity_status,
       CAST(count(o.customer_segment) AS BIGINT) AS n_customers,
       CASE WHEN (SELECT count(*) FROM customer_overview) = 0 THEN 0.0
            ELSE count(o.customer_segment) / (SELECT count(*) FROM customer_overview) END AS share
FROM (VALUES ('VIP'), ('HIGH_VALUE'), ('FREQUENT'), ('REGULAR'), ('OCCASIONAL')) s(customer_segment)
CROSS JOIN (VALUES ('ACTIVE'), ('DORMANT'), ('CHURNED'), ('NO_ACTIVITY')) a(customer_activity_status)
LEFT JOIN customer_overview o
  ON o.customer_segment = s.customer_segment AND o.customer_activity_status = a.customer_activity_status
GROUP BY s.customer_segment, a.customer_activity_status
