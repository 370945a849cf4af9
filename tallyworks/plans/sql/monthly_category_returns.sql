SELECT category, date_trunc('month', order_date)::DATE AS month,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'Returned') AS returned_orders,
    100 * returned_orders / order_count AS return_rate_pct
FROM order_items
JOIN shop_orders USING (order_id)
JOIN shop_products USING (product_id)
GROUP BY category, month
