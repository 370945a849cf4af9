WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM payments
    WHERE customer_id IS NOT NULL
)
SELECT * FROM activity
