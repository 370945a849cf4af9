SELECT date_trunc('month', transaction_date)::DATE AS month,
    sum(amount) AS mrr, count(DISTINCT customer_id) AS active
FROM payments
GROUP BY ALL
