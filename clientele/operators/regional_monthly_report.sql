, activity AS (
    SELECT customer_id, order_date AS day, order_id, order_amount FROM silver_orders_active
    UNION ALL BY NAME SELECT customer_id, ticket_date AS day, ticket_id FROM silver_customer_support
    UNION ALL BY NAME SELECT customer_id, event_date AS day, event_id FROM silver_web_events
), located AS (
    SELECT a.*, c.state AS region FROM activity a LEFT JOIN silver_customers_dedup c ON a.customer_id = c.customer_id
    UNION ALL BY NAME SELECT registration_date AS day, state AS region, 1 AS account FROM silver_customers_dedup
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, region,
       count(account) AS new_accounts,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS orders,
       coalesce(CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE), 0) AS spend,
       count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT event_id) AS web_events
FROM located
GROUP BY ALL
