WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM subscribers
),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS month_index,
        count(DISTINCT customer_id) AS customers, cohort_size
    FROM payments
    JOIN members USING (customer_id)
    GROUP BY ALL
)
SELECT *, round((100 * customers / cohort_size)::DECIMAL(28,9), 2)::DOUBLE AS retention_pct
FROM cells
