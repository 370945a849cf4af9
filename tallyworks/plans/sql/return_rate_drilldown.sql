WITH lines AS (
    SELECT order_id, status, category, product_id AS product, strftime(order_date, '%Y-%m') AS month
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_products USING (product_id)
)
SELECT dimension, label,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'Returned') AS returned_orders,
    100 * returned_orders / order_count AS return_rate_pct
FROM lines UNPIVOT (label FOR dimension IN (category, product, month))
GROUP BY dimension, label
