, paid AS (
    SELECT order_id, CAST(sum(CAST(payment_amount AS DECIMAL(38, 10))) FILTER (WHERE payment_status = 'SUCCESS') AS DOUBLE) AS amount
    FROM (SELECT DISTINCT ON (payment_id) * FROM silver_payments)
    GROUP BY order_id
), compared AS (
    SELECT coalesce(o.order_id, p.order_id) AS order_id, o.customer_id,
           CASE WHEN upper(trim(o.order_status)) = 'CANCELLED' THEN 0 ELSE o.order_amount END AS due,
           coalesce(p.amount, 0) AS paid
    FROM (SELECT * FROM silver_orders WHERE order_id IS NOT NULL) o FULL JOIN paid p ON o.order_id = p.order_id
)
SELECT order_id, customer_id, due, paid,
       CASE WHEN due IS NULL THEN 'NO_ORDER'
            WHEN abs(paid - due) < 0.005 THEN 'SETTLED'
            WHEN paid = 0 THEN 'UNPAID'
            WHEN paid < due THEN 'UNDERPAID'
            ELSE 'OVERPAID' END AS result
FROM compared
