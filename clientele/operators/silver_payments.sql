SELECT * FROM silver_payments
