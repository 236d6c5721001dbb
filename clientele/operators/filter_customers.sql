SELECT * FROM customer_overview
WHERE customer_segment IN ('VIP', 'HIGH_VALUE')
  AND customer_activity_status IN ('ACTIVE', 'DORMANT')
