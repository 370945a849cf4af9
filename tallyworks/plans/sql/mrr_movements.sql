WITH spend AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month, sum(amount) AS paid,
        month = min(month) OVER (PARTITION BY customer_id) AS is_new
    FROM payments
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, month
),
a_month_on AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, paid AS earlier FROM spend
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM spend
)
SELECT month,
    coalesce(sum(earlier), 0) AS opening_mrr,
    coalesce(sum(paid) FILTER (is_new), 0) AS new_mrr,
    coalesce(sum(paid) FILTER (NOT is_new AND earlier IS NULL), 0) AS reactivated_mrr,
    coalesce(sum(paid - earlier) FILTER (paid > earlier), 0) AS expansion_mrr,
    coalesce(sum(earlier - paid) FILTER (paid < earlier), 0) AS contraction_mrr,
    coalesce(sum(earlier) FILTER (paid IS NULL), 0) AS churned_mrr,
    coalesce(sum(paid), 0) AS closing_mrr
FROM calendar
LEFT JOIN (SELECT * FROM spend FULL JOIN a_month_on USING (customer_id, month)) USING (month)
GROUP BY month
