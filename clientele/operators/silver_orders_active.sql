SELECT * FROM silver_orders_active
