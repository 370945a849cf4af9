SELECT customer_id, min(transaction_date) AS first_tx, max(transaction_date) AS last_tx,
    count(*) AS tx_count, sum(amount) AS total_revenue,
    count(DISTINCT date_trunc('month', transaction_date))::INT AS active_months,
    last(plan ORDER BY transaction_date, transaction_id) AS current_plan
FROM payments
WHERE customer_id IS NOT NULL
GROUP BY ALL
