WITH lifetime AS (
    SELECT s.*, sum(amount) AS ltv
    FROM subscribers AS s
    JOIN payments USING (customer_id)
    GROUP BY ALL
),
plans AS (
    SELECT plan, count(*) AS customers, avg(monthly_price) AS avg_price, avg(ltv) AS avg_ltv
    FROM lifetime
    GROUP BY plan
)
SELECT *, lead(plan) OVER ladder AS next_plan,
    customers * (lead(avg_ltv) OVER ladder - avg_ltv) / 100 AS upgrade_value,
    customers * avg_ltv / 100 AS signup_value
FROM plans
WINDOW ladder AS (ORDER BY avg_price, plan)
