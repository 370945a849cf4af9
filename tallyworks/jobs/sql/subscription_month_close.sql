WITH members AS (
    SELECT customer_id FROM subscribers
    WHERE length(customer_id) <= 16 AND length(country) <= 8
        AND length(acq_channel) <= 32 AND length(plan) <= 16
),
screened AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month,
        (length(plan) <= 16 AND length(charge_type) <= 32
            AND customer_id IN (SELECT customer_id FROM members)) IS TRUE AS accepted
    FROM payments
),
judged AS (
    SELECT *, accepted AND row_number() OVER (
        PARTITION BY accepted, customer_id, month ORDER BY transaction_date, transaction_id
    ) = 1 AS kept
    FROM screened
),
active AS (
    SELECT customer_id, month FROM judged WHERE kept
),
churn AS (
    SELECT (was.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS base,
        count(*) - count(still.customer_id) AS churned
    FROM active AS was
    LEFT JOIN active AS still
        ON still.customer_id = was.customer_id AND still.month = was.month + INTERVAL 1 MONTH
    GROUP BY was.month
)
SELECT month, sum(amount) AS billed_amount,
    coalesce(sum(amount) FILTER (NOT accepted), 0) AS rejected_amount,
    coalesce(sum(amount) FILTER (accepted AND NOT kept), 0) AS duplicate_amount,
    coalesce(sum(amount) FILTER (kept), 0) AS mrr, count(*) FILTER (kept) AS active_customers,
    coalesce(churned, 0) AS churned_customers, 100 * churned / base AS churn_pct
FROM judged LEFT JOIN churn USING (month)
GROUP BY month, churned, base
