WITH fact AS (
    SELECT i.*, order_date, customer_id, channel, status, product_name, category,
        region, country, segment
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    WHERE status <> 'Cancelled'
)
SELECT dimension, label, sum(gross_revenue) AS revenue, count(DISTINCT customer_id) AS customers,
    100 * revenue / (SELECT nullif(sum(gross_revenue), 0) FROM fact) AS revenue_share_pct,
    100 * customers / (SELECT count(DISTINCT customer_id) FROM fact) AS customer_share_pct,
    revenue / customers AS revenue_per_customer
FROM fact UNPIVOT (label FOR dimension IN (category, region, segment))
GROUP BY dimension, label
