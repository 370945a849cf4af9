WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
)
SELECT order_date, sum(gross_revenue) AS revenue,
    sum(revenue) OVER (ORDER BY order_date ROWS 29 PRECEDING) AS revenue_trailing_30d,
    sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 29 DAYS PRECEDING) AS revenue_calendar_30d
FROM net
GROUP BY order_date
