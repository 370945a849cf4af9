WITH fact AS (
    SELECT i.*, order_date, customer_id, channel, status, product_name, category,
        region, country, segment
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    WHERE status <> 'Cancelled'
)
SELECT * FROM fact
