SELECT 'lowercase' AS "check", 'silver_customers_dedup' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NOT NULL AND email <> lower(email)) AS BIGINT) AS violations, CAST(count(*) FILTER (WHERE email IS NOT NULL AND email <> lower(email)) AS BIGINT) = 0 AS passed FROM silver_customers_dedup
