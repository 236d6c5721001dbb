SELECT * FROM customer_overview
WHERE contains(lower(concat_ws(' ', customer_id, first_name, last_name, email)), 'inbox')
