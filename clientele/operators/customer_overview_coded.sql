SELECT * FROM customer_overview_coded
