WITH customers AS (
    SELECT * FROM shop_customers
    WHERE length(customer_id) <= 16 AND length(country) <= 64
        AND length(region) <= 32 AND length(segment) <= 32
),
products AS (
    SELECT * FROM shop_products
    WHERE length(product_id) <= 16 AND length(product_name) <= 64 AND length(category) <= 32
),
headers AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE length(order_id) <= 16 AND length(channel) <= 32 AND length(status) <= 16
        AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
),
lines AS (
    SELECT * FROM order_items
    WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM headers))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
),
counts (table_name, rows_read, rows_repeated, rows_loaded) AS (
    SELECT 'shop_customers', count(*), 0, (SELECT count(*) FROM customers) FROM shop_customers
    UNION ALL
    SELECT 'shop_products', count(*), 0, (SELECT count(*) FROM products) FROM shop_products
    UNION ALL
    SELECT 'shop_orders', count(*), count(*) - count(DISTINCT order_id),
        (SELECT count(*) FROM headers)
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), 0, (SELECT count(*) FROM lines) FROM order_items
    UNION ALL
    SELECT 'daily_funnel', count(*), 0, count(*) FILTER (length(channel) <= 32) FROM daily_funnel
)
SELECT table_name, rows_read, rows_repeated,
    rows_read - rows_repeated - rows_loaded AS rows_rejected, rows_loaded
FROM counts
