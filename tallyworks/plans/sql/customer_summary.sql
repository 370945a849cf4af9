SELECT customer_id, s.plan, acq_channel, country,
    min(transaction_date) AS first_tx,
    max(transaction_date) AS last_tx,
    count(*) AS tx_count,
    sum(amount) AS total_revenue,
    round((total_revenue / tx_count)::DECIMAL(28,9), 2)::DOUBLE AS avg_tx_value,
    date_diff('month', first_tx, last_tx)::INT AS lifespan_months,
    if((SELECT max(transaction_date) FROM payments) - last_tx <= 60, 'Active', 'Churned') AS status
FROM subscribers AS s
JOIN payments USING (customer_id)
GROUP BY customer_id, s.plan, acq_channel, country
