WITH known AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month
    FROM payments
    WHERE customer_id IN (SELECT customer_id FROM subscribers)
),
per_payer AS (
    SELECT count(*) AS paid, sum(amount) AS ltv, max(month) AS until,
        sum(amount) FILTER (month = (SELECT max(month) FROM known)) AS latest_spend
    FROM known
    GROUP BY customer_id
)
SELECT (SELECT count(*) FROM subscribers) AS customers,
    count(*) AS payers,
    (SELECT count(*) FROM payments) - coalesce(sum(paid), 0)::BIGINT AS unmatched_payments,
    coalesce(sum(ltv), 0) AS total_revenue,
    avg(ltv) AS avg_ltv,
    median(ltv::DOUBLE) AS median_ltv,
    max(until) AS last_month,
    coalesce(sum(latest_spend), 0) AS mrr_last_month,
    count(latest_spend) AS active_last_month
FROM per_payer
