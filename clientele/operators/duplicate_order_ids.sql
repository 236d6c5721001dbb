SELECT order_id, count(*) AS n FROM customer_orders GROUP BY order_id HAVING count(*) > 1
