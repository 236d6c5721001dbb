SELECT 'accepted_values' AS "check", 'silver_customers_dedup' AS table_name, 'customer_status' AS column_name, CAST(count(*) FILTER (WHERE customer_status NOT IN ('ACTIVE','INACTIVE')) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE customer_status NOT IN ('ACTIVE','INACTIVE')) AS BIGINT) = 0 AS passed FROM silver_customers_dedup
UNION ALL
SELECT 'accepted_values' AS "check", 'silver_customer_support' AS table_name, 'ticket_status' AS column_name, CAST(count(*) FILTER (WHERE ticket_status NOT IN ('OPEN','RESOLVED','CLOSED')) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE ticket_status NOT IN ('OPEN','RESOLVED','CLOSED')) AS BIGINT) = 0 AS passed FROM silver_customer_support
UNION ALL
SELECT 'accepted_values' AS "check", 'customer_overview' AS table_name, 'customer_segment' AS column_name, CAST(count(*) FILTER (WHERE customer_segment IS NULL OR customer_segment NOT IN ('VIP','HIGH_VALUE','FREQUENT','REGULAR','OCCASIONAL')) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE customer_segment IS NULL OR customer_segment NOT IN ('VIP','HIGH_VALUE','FREQUENT','REGULAR','OCCASIONAL')) AS BIGINT) = 0 AS passed FROM customer_overview
UNION ALL
SELECT 'accepted_values' AS "check", 'customer_overview' AS table_name, 'customer_activity_status' AS column_name, CAST(count(*) FILTER (WHERE customer_activity_status IS NULL OR customer_activity_status NOT IN ('ACTIVE','DORMANT','CHURNED','NO_ACTIVITY')) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE customer_activity_status IS NULL OR customer_activity_status NOT IN ('ACTIVE','DORMANT','CHURNED','NO_ACTIVITY')) AS BIGINT) = 0 AS passed FROM customer_overview
