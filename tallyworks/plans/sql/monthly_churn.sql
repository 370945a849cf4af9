WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM payments
    WHERE customer_id IS NOT NULL
),
due AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS churn_month FROM activity
)
SELECT churn_month, count(*) - count(activity.month) AS churned_customers,
    count(*) AS active_in_prev_month,
    round((100 * churned_customers / count(*))::DECIMAL(28,9), 2)::DOUBLE AS churn_rate_pct
FROM due
LEFT JOIN activity ON activity.customer_id = due.customer_id AND activity.month = churn_month
GROUP BY churn_month
