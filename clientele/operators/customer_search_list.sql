SELECT * FROM (
    SELECT row_number() OVER (ORDER BY total_spend DESC, customer_id ASC NULLS LAST) AS rank,
           customer_id, first_name, last_name, email, customer_segment, customer_activity_status,
           total_orders, total_spend
    FROM customer_overview
    WHERE contains(lower(concat_ws(' ', customer_id, first_name, last_name, email)), 'mail')
      AND customer_activity_status IN ('ACTIVE'))
WHERE rank <= 20
