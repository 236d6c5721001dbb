SELECT * FROM customer_overview ORDER BY customer_id ASC NULLS LAST LIMIT 5
