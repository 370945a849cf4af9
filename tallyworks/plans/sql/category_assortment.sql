WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
),
sold AS (
    SELECT product_id, sum(gross_revenue) AS takings FROM net GROUP BY ALL
)
SELECT category, count(*) AS products_listed, count(takings) AS products_sold,
    avg(unit_price) AS avg_list_price,
    coalesce(sum(takings), 0) AS revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share_pct,
    revenue / count(*) AS revenue_per_product
FROM shop_products
LEFT JOIN sold USING (product_id)
GROUP BY category
