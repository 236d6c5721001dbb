, history AS (
    SELECT customer_id, order_date AS activity_date, 'ORDER' AS kind, order_id AS activity_id,
           upper(trim(order_status)) AS status, order_amount AS amount
    FROM silver_orders
    UNION SELECT o.customer_id, payment_date, 'PAYMENT', payment_id, payment_status, payment_amount
    FROM silver_payments p JOIN silver_orders o ON p.order_id = o.order_id
    UNION SELECT customer_id, ticket_date, 'TICKET', ticket_id, ticket_status, NULL FROM silver_customer_support
    UNION SELECT customer_id, event_date, 'EVENT', event_id, event_type, NULL FROM silver_web_events
)
SELECT history.* FROM history JOIN silver_customers_dedup USING (customer_id)
