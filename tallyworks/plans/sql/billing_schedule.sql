WITH lifetimes AS (
    SELECT s.*, max(date_diff('month', signup_date, transaction_date)) + 1 AS lifetime
    FROM subscribers AS s
    JOIN payments USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, charge_no, (signup_date + to_months(charge_no))::DATE AS charge_date,
    plan, monthly_price AS amount
FROM (SELECT *, unnest(range(lifetime))::INT AS charge_no FROM lifetimes)
WHERE charge_date <= (SELECT max(transaction_date) FROM payments)
