WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
),
order_values AS (
    SELECT channel, sum(gross_revenue) / count(DISTINCT order_id) AS net_aov FROM net GROUP BY ALL
),
uplift AS (
    SELECT channel, sum(sessions) * sum(purchases) / nullif(100 * sum(add_to_cart), 0)
        AS extra_orders
    FROM daily_funnel
    GROUP BY ALL
)
SELECT channel, extra_orders, net_aov, extra_orders * net_aov AS extra_revenue
FROM uplift
LEFT JOIN order_values USING (channel)
