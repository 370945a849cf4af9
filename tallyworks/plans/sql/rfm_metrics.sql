WITH rfm AS (
    SELECT customer_id,
        ((SELECT max(transaction_date) FROM payments) - max(transaction_date))::INT AS recency,
        count(*) AS frequency, sum(amount) AS monetary
    FROM payments
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * FROM rfm
