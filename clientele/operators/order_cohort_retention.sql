, bought AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, order_amount,
           min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
    FROM silver_orders_active
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT CAST(cohort AS DATE) AS cohort_month,
       date_diff('month', cohort, month) AS month_number,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) AS spend,
       count(DISTINCT customer_id) / (SELECT count(DISTINCT b.customer_id) FROM bought b WHERE b.cohort = bought.cohort) AS retention
FROM bought
GROUP BY cohort, month
