SELECT CAST(count(*) FILTER (
           WHERE contains(lower(concat_ws(' ', customer_id, first_name, last_name, email)), 'inbox')
             AND customer_segment IN ('VIP', 'HIGH_VALUE')) AS BIGINT) AS matched,
       CAST(count(*) AS BIGINT) AS total
FROM customer_overview
