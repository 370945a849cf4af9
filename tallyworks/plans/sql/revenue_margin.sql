WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
),
totals AS (
    SELECT sum(gross_revenue) AS net_revenue, sum(gross_profit) AS gross_profit FROM net
)
SELECT *,
    round((100 * gross_profit / nullif(net_revenue, 0))::DECIMAL(28,9), 2)::DOUBLE
        AS gross_margin_pct
FROM totals
