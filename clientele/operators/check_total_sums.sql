SELECT 'sum' AS "check", 'gold_customer_support' AS table_name, 'ticket_counts' AS column_name, CAST(count(*) FILTER (WHERE ticket_counts <> open_tickets_count + resolved_tickets_count + closed_tickets_count) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE ticket_counts <> open_tickets_count + resolved_tickets_count + closed_tickets_count) AS BIGINT) = 0 AS passed FROM gold_customer_support
UNION ALL
SELECT 'sum' AS "check", 'gold_customer_engagement' AS table_name, 'web_events' AS column_name, CAST(count(*) FILTER (WHERE web_events <> cart_events + login_events + page_view_events + product_view_events + search_events) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE web_events <> cart_events + login_events + page_view_events + product_view_events + search_events) AS BIGINT) = 0 AS passed FROM gold_customer_engagement
