WITH fact AS (
    SELECT i.*, order_date, customer_id, channel, status, product_name, category,
        region, country, segment
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    WHERE status <> 'Cancelled'
)
SELECT coalesce(sum(gross_revenue), 0) AS net_revenue,
    coalesce(sum(fact.gross_profit), 0) AS gross_profit,
    100 * sum(fact.gross_profit) / nullif(net_revenue, 0) AS gross_margin_pct,
    count(*) AS fact_lines,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    net_revenue / nullif(order_count, 0) AS aov,
    (SELECT 100 * avg((status = 'Returned')::INT) FROM (SELECT DISTINCT * FROM shop_orders))
        AS return_rate_pct,
    (SELECT 100 * sum(purchases) / nullif(sum(sessions), 0) FROM daily_funnel) AS conversion_pct
FROM fact
