WITH at_risk AS (
    SELECT customer_id, max(transaction_date) AS last_tx, count(*) AS frequency,
        sum(amount) AS monetary
    FROM payments
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    QUALIFY ntile(3) OVER (ORDER BY last_tx DESC, customer_id) = 3
        AND ntile(3) OVER (ORDER BY frequency DESC, customer_id) = 1
)
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority,
    plan, acq_channel, last_tx, frequency, monetary
FROM at_risk
LEFT JOIN subscribers USING (customer_id)
