WITH members AS (
    SELECT customer_id, acq_channel, date_trunc('month', signup_date)::DATE AS cohort_month
    FROM subscribers
),
ledger (acq_channel, cohort_month, age, signup, spent, paid) AS (
    SELECT acq_channel, cohort_month, 0, 1, NULL, 0 FROM members
    UNION ALL
    SELECT acq_channel, date_trunc('month', spend_date)::DATE, 0, 0, amount, 0
    FROM acquisition_spend
    UNION ALL
    SELECT acq_channel, cohort_month,
        greatest(date_diff('month', cohort_month, transaction_date), 0), 0, NULL, amount
    FROM members JOIN payments USING (customer_id)
),
balances AS (
    SELECT *, sum(paid) OVER so_far - sum(spent) OVER so_far AS balance
    FROM ledger
    WINDOW so_far AS (PARTITION BY acq_channel, cohort_month ORDER BY age)
)
SELECT acq_channel, cohort_month, sum(signup)::BIGINT AS signups, sum(spent) AS spend,
    sum(paid) AS revenue, (min(age) FILTER (balance >= 0))::INT AS payback_months,
    spend / nullif(signups, 0) AS cac, revenue / nullif(signups, 0) AS avg_ltv,
    revenue / nullif(spend, 0) AS ltv_to_cac,
    date_diff('month', cohort_month, (SELECT max(transaction_date) FROM payments))::INT
        AS months_observed
FROM balances
GROUP BY acq_channel, cohort_month
