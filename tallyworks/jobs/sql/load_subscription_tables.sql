WITH members AS (
    SELECT * FROM subscribers
    WHERE length(customer_id) <= 16 AND length(country) <= 8
        AND length(acq_channel) <= 32 AND length(plan) <= 16
),
charges AS (
    SELECT * FROM payments
    WHERE length(plan) <= 16 AND length(charge_type) <= 32
        AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM members))
),
counts (table_name, rows_read, rows_loaded, first_date, last_date, total_amount) AS (
    SELECT 'subscribers', (SELECT count(*) FROM subscribers), count(*),
        min(signup_date), max(signup_date), sum(monthly_price)
    FROM members
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM payments), count(*),
        min(transaction_date), max(transaction_date), sum(amount)
    FROM charges
)
SELECT table_name, rows_read, rows_read - rows_loaded AS rows_rejected, rows_loaded,
    first_date, last_date, total_amount
FROM counts
