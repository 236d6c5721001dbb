-- Reference definitions of every layer, for DuckDB over the raw sources registered
-- as views customers, customer_orders, payments, support_tickets and web_events.
-- Each reference query is this list of common table expressions followed by its
-- own SELECT. The reporting day is 2026-07-01.
silver_customers AS (
    SELECT trim(customer_id) AS customer_id,
           trim(first_name) AS first_name,
           trim(last_name) AS last_name,
           lower(trim(email)) AS email,
           coalesce(phone, 'UNKNOWN') AS phone,
           upper(trim(state)) AS state,
           registration_date,
           upper(trim(customer_status)) AS customer_status
    FROM customers
),
silver_customers_dedup AS (
    SELECT * FROM silver_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY registration_date DESC NULLS LAST, first_name ASC NULLS LAST,
                 last_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
                 state ASC NULLS LAST, customer_status ASC NULLS LAST) = 1
),
valid_orders AS (
    SELECT * FROM customer_orders WHERE order_amount >= 0
),
silver_orders AS (
    SELECT * FROM valid_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC NULLS LAST, customer_id ASC NULLS LAST,
                 order_amount ASC NULLS LAST, order_status ASC NULLS LAST) = 1
),
silver_orders_active AS (
    SELECT order_id, customer_id, order_date, order_amount,
           upper(trim(order_status)) AS order_status
    FROM silver_orders
    WHERE upper(trim(order_status)) <> 'CANCELLED'
),
silver_payments AS (
    SELECT payment_id, order_id, payment_date, payment_amount,
           upper(trim(payment_status)) AS payment_status
    FROM payments
),
silver_customer_support AS (
    SELECT ticket_id, customer_id, ticket_date, upper(trim(category)) AS category,
           upper(trim(ticket_status)) AS ticket_status
    FROM support_tickets
),
silver_web_events AS (
    SELECT event_id, customer_id, event_date, upper(trim(event_type)) AS event_type,
           upper(trim(channel)) AS channel
    FROM web_events
),
gold_customer_orders AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_spend,
           CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS average_order_value,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM silver_orders_active
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
gold_customer_support AS (
    SELECT customer_id,
           count(DISTINCT ticket_id) AS ticket_counts,
           min(ticket_date) AS first_ticket_date,
           max(ticket_date) AS last_ticket_date,
           count(DISTINCT ticket_id) FILTER (WHERE ticket_status = 'RESOLVED') AS resolved_tickets_count,
           count(DISTINCT ticket_id) FILTER (WHERE ticket_status = 'CLOSED') AS closed_tickets_count,
           count(DISTINCT ticket_id) FILTER (WHERE ticket_status = 'OPEN') AS open_tickets_count
    FROM silver_customer_support
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
gold_customer_engagement AS (
    SELECT customer_id,
           count(DISTINCT event_id) AS web_events,
           min(event_date) AS first_event_date,
           max(event_date) AS last_event_date,
           count(DISTINCT event_id) FILTER (WHERE event_type = 'CART') AS cart_events,
           count(DISTINCT event_id) FILTER (WHERE event_type = 'LOGIN') AS login_events,
           count(DISTINCT event_id) FILTER (WHERE event_type = 'PAGE_VIEW') AS page_view_events,
           count(DISTINCT event_id) FILTER (WHERE event_type = 'PRODUCT_VIEW') AS product_view_events,
           count(DISTINCT event_id) FILTER (WHERE event_type = 'SEARCH') AS search_events,
           count(DISTINCT event_id) FILTER (WHERE channel = 'EMAIL') AS email_events,
           count(DISTINCT event_id) FILTER (WHERE channel = 'MOBILE') AS mobile_events,
           count(DISTINCT event_id) FILTER (WHERE channel = 'WEB') AS web_channel_events
    FROM silver_web_events
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
overview_base AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.email, c.phone, c.customer_status,
           CAST(coalesce(o.total_orders, 0) AS BIGINT) AS total_orders,
           round_even(coalesce(o.total_spend, 0) * 100, 0) / 100 AS total_spend,
           round_even(coalesce(o.average_order_value, 0) * 100, 0) / 100 AS average_order_value,
           o.first_order_date, o.last_order_date,
           CAST(coalesce(s.open_tickets_count, 0) AS BIGINT) AS open_tickets_count,
           CAST(coalesce(s.resolved_tickets_count, 0) AS BIGINT) AS resolved_tickets_count,
           CAST(coalesce(s.closed_tickets_count, 0) AS BIGINT) AS closed_tickets_count,
           CAST(coalesce(e.web_events, 0) AS BIGINT) AS web_events,
           date_diff('day', greatest(o.last_order_date, s.last_ticket_date, e.last_event_date),
                     DATE '2026-07-01') AS days_since
    FROM silver_customers_dedup c
    LEFT JOIN gold_customer_orders o ON c.customer_id = o.customer_id
    LEFT JOIN gold_customer_support s ON c.customer_id = s.customer_id
    LEFT JOIN gold_customer_engagement e ON c.customer_id = e.customer_id
),
overview_segmented AS (
    SELECT *,
           CASE WHEN total_spend >= 100000 THEN 'VIP'
                WHEN total_spend >= 75000 THEN 'HIGH_VALUE'
                WHEN total_spend >= 50000 THEN 'FREQUENT'
                WHEN total_spend >= 25000 THEN 'REGULAR'
                ELSE 'OCCASIONAL' END AS customer_segment
    FROM overview_base
),
customer_overview AS (
    SELECT customer_id, first_name, last_name, email, phone, customer_status, total_orders,
           total_spend, average_order_value, first_order_date, last_order_date,
           open_tickets_count, resolved_tickets_count, closed_tickets_count, web_events,
           customer_segment,
           CASE WHEN days_since IS NULL THEN 'NO_ACTIVITY'
                WHEN days_since <= 90 THEN 'ACTIVE'
                WHEN days_since <= 365 THEN 'DORMANT'
                ELSE 'CHURNED' END AS customer_activity_status
    FROM overview_segmented
),
customer_overview_coded AS (
    SELECT customer_id, first_name, last_name, email, phone,
           CASE WHEN days_since IS NULL THEN 'INACTIVE'
                WHEN days_since < 30 THEN 'ACTIVE'
                WHEN days_since < 90 THEN 'AT_RISK'
                ELSE 'INACTIVE' END AS customer_status,
           total_orders, total_spend, average_order_value, first_order_date, last_order_date,
           open_tickets_count, resolved_tickets_count, closed_tickets_count, web_events,
           customer_segment
    FROM overview_segmented
)
