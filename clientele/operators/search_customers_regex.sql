SELECT * FROM customer_overview
WHERE regexp_matches(lower(concat_ws(' ', customer_id, first_name, last_name, email)), '@(inbox|postbox)\.')
