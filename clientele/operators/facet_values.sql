SELECT DISTINCT 'customer_segment' AS facet, customer_segment AS value
FROM customer_overview WHERE customer_segment IS NOT NULL
UNION ALL
SELECT DISTINCT 'customer_activity_status', customer_activity_status
FROM customer_overview WHERE customer_activity_status IS NOT NULL
