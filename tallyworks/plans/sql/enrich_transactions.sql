SELECT p.*,
    date_trunc('month', transaction_date)::DATE AS month,
    date_trunc('month', signup_date)::DATE AS cohort_month,
    acq_channel, s.plan AS customer_plan, s.customer_id IS NOT NULL AS matched
FROM payments AS p
LEFT JOIN subscribers AS s ON s.customer_id = p.customer_id
