WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM payments
    WHERE customer_id IS NOT NULL
),
months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous
    FROM (SELECT DISTINCT month FROM activity)
),
churn AS (
    SELECT months.month, count(*) - count(later.customer_id) AS churned, count(*) AS base,
        100 * churned / base AS churn_pct
    FROM months
    JOIN activity AS earlier ON earlier.month = months.previous
    LEFT JOIN activity AS later
        ON later.month = months.month AND later.customer_id = earlier.customer_id
    GROUP BY months.month
),
cuts AS (
    SELECT unnest([0.5, 1, 2])::DOUBLE AS cut_points, avg(churn_pct) AS today
    FROM (SELECT * FROM churn ORDER BY month DESC LIMIT 12)
)
SELECT cut_points, today - cut_points AS churn_pct,
    100 / churn_pct AS lifetime_months,
    lifetime_months - 100 / today AS months_gained,
    100 * cut_points / churn_pct AS lifetime_gain_pct
FROM cuts
WHERE today > cut_points
