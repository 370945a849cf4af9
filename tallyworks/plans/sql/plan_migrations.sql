WITH plans AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month,
        last(plan ORDER BY transaction_date, transaction_id) AS plan
    FROM payments
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.plan AS from_plan, later.plan AS to_plan, count(*) AS payer_months,
    100 * payer_months / sum(payer_months) OVER (PARTITION BY from_plan) AS rate_pct
FROM plans AS earlier
LEFT JOIN plans AS later
    ON later.customer_id = earlier.customer_id AND later.month = earlier.month + INTERVAL 1 MONTH
WHERE earlier.month < (SELECT max(month) FROM plans)
GROUP BY from_plan, to_plan
