WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
)
SELECT product_id, product_name, category,
    sum(gross_revenue) AS revenue,
    sum(quantity)::BIGINT AS units_sold,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT
        AS rank_in_category
FROM net
JOIN shop_products USING (product_id)
GROUP BY product_id, product_name, category
ORDER BY revenue DESC, product_id
LIMIT 10
