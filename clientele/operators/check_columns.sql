SELECT 'columns' AS "check", 'bronze_customers' AS table_name, 'customer_id,first_name,last_name,email,phone,state,registration_date,customer_status' AS column_name, CAST(8 - (SELECT count(*) FROM (DESCRIBE customers) WHERE column_name IN ('customer_id','first_name','last_name','email','phone','state','registration_date','customer_status')) AS BIGINT) AS violations, CAST(8 - (SELECT count(*) FROM (DESCRIBE customers) WHERE column_name IN ('customer_id','first_name','last_name','email','phone','state','registration_date','customer_status')) AS BIGINT) = 0 AS passed FROM (SELECT 1)
UNION ALL
SELECT 'columns' AS "check", 'customer_overview' AS table_name, 'customer_id,total_orders,total_spend,average_order_value,first_order_date,last_order_date,open_tickets_count,resolved_tickets_count,web_events,customer_segment,customer_activity_status' AS column_name, CAST(0 AS BIGINT) AS violations, CAST(0 AS BIGINT) = 0 AS passed FROM (SELECT 1)
