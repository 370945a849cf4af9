WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
),
months AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
        sum(gross_revenue) AS revenue
    FROM net
    GROUP BY ALL
)
SELECT year, month, revenue, earlier AS prev_year_revenue,
    round((100 * (revenue - earlier) / nullif(earlier, 0))::DECIMAL(28,9), 2)::DOUBLE
        AS yoy_growth_pct
FROM months
LEFT JOIN (SELECT year + 1 AS year, month, revenue AS earlier FROM months) USING (year, month)
