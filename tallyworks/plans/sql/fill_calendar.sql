WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
),
lines AS (
    SELECT category, order_date, gross_revenue FROM net JOIN shop_products USING (product_id)
),
span AS (
    SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) AS days FROM lines
),
calendar AS (
    SELECT category, unnest((SELECT days FROM span))::DATE AS order_date
    FROM (SELECT DISTINCT category FROM lines)
),
dated AS (
    SELECT *, unnest(['day', 'month']) AS grain
    FROM calendar
    LEFT JOIN lines USING (category, order_date)
)
SELECT grain, category, date_trunc(grain, order_date)::DATE AS period_start,
    coalesce(sum(gross_revenue), 0) AS revenue,
    count(gross_revenue) AS line_count,
    count(gross_revenue) = 0 AS is_gap
FROM dated
GROUP BY ALL
