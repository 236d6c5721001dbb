SELECT * FROM valid_orders
