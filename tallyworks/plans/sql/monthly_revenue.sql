WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
),
months AS (
    SELECT date_trunc('month', order_date)::DATE AS month,
        sum(gross_revenue) AS revenue, sum(gross_profit) AS gross_profit,
        lag(revenue) OVER (ORDER BY month) AS earlier
    FROM net
    GROUP BY month
)
SELECT month, revenue, gross_profit, earlier AS prev_month_revenue,
    round((100 * (revenue - earlier) / nullif(earlier, 0))::DECIMAL(28,9), 2)::DOUBLE
        AS mom_growth_pct
FROM months
