WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
),
months AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sum(gross_revenue) AS revenue,
        month(order_date) >= 11 AS is_peak
    FROM net
    GROUP BY ALL
)
SELECT *,
    100 * sum(if(is_peak, revenue, 0)) OVER () / nullif(sum(revenue) OVER (), 0) AS peak_share_pct,
    revenue / nullif(avg(revenue) OVER quarter_before, 0) AS lift
FROM months
WINDOW quarter_before AS (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
