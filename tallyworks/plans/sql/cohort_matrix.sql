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
SELECT *
FROM (SELECT cohort_month, 'm' || month_index AS age, 100 * customers / cohort_size
    AS kept FROM cells)
PIVOT (
    max(kept) FOR age IN
        ('m0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12')
)
ORDER BY cohort_month DESC
LIMIT 18
