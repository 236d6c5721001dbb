, ids AS (
    SELECT customer_id, 'o' AS kind FROM silver_orders
    UNION ALL SELECT customer_id, 't' FROM silver_customer_support
    UNION ALL SELECT customer_id, 'e' FROM silver_web_events
),
forms AS (
    SELECT customer_id, upper(regexp_replace(customer_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS form
    FROM (SELECT customer_id FROM ids UNION SELECT customer_id FROM silver_customers_dedup)
),
meant AS (
    SELECT form, min(customer_id) AS matched_customer_id
    FROM silver_customers_dedup JOIN forms USING (customer_id)
    GROUP BY form HAVING count(*) = 1
)
SELECT customer_id, matched_customer_id,
       count(*) FILTER (WHERE kind = 'o') AS order_rows,
       count(*) FILTER (WHERE kind = 't') AS ticket_rows,
       count(*) FILTER (WHERE kind = 'e') AS event_rows
FROM ids JOIN forms USING (customer_id) LEFT JOIN meant USING (form)
WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers_dedup WHERE customer_id IS NOT NULL)
GROUP BY ALL
