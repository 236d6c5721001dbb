SELECT c.customer_id, o.last_order_date, s.last_ticket_date, e.last_event_date,
       greatest(o.last_order_date, s.last_ticket_date, e.last_event_date) AS last_activity_date
FROM silver_customers_dedup c
LEFT JOIN gold_customer_orders o ON c.customer_id = o.customer_id
LEFT JOIN gold_customer_support s ON c.customer_id = s.customer_id
LEFT JOIN gold_customer_engagement e ON c.customer_id = e.customer_id
