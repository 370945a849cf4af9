WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
)
SELECT category, sum(gross_revenue) AS revenue, sum(net.gross_profit) AS gross_profit,
    round((100 * sum(net.gross_profit) / nullif(revenue, 0))::DECIMAL(28,9), 2)::DOUBLE
        AS margin_pct,
    sum(quantity)::BIGINT AS units_sold
FROM net
JOIN shop_products USING (product_id)
GROUP BY category
