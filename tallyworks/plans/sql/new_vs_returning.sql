WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM payments
    WHERE customer_id IS NOT NULL
)
SELECT month, count(*) FILTER (visit = 1) AS new_customers,
    count(*) FILTER (visit > 1) AS returning_customers, count(*) AS active_customers
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month) AS visit FROM activity)
GROUP BY ALL
