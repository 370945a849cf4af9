SELECT *, date_trunc('month', transaction_date)::DATE AS month
FROM payments
WHERE customer_id IN (SELECT customer_id FROM subscribers)
QUALIFY row_number()
    OVER (PARTITION BY customer_id, month ORDER BY transaction_date, transaction_id) = 1
