SELECT * FROM silver_customer_support
