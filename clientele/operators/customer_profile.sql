SELECT *, coalesce(customer_id, '') || ' — ' || coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS label
FROM customer_overview WHERE customer_id = 'C0000000008'
