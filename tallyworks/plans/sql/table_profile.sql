SELECT 'shop_customers' AS table_name, count(*) AS row_count, 5 AS column_count,
    min(signup_date) AS first_date, max(signup_date) AS last_date
FROM shop_customers
UNION ALL SELECT 'shop_products', count(*), 5, NULL, NULL FROM shop_products
UNION ALL SELECT 'shop_orders', count(*), 5, min(order_date), max(order_date) FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 9, NULL, NULL FROM order_items
UNION ALL SELECT 'daily_funnel', count(*), 6, min(funnel_date), max(funnel_date) FROM daily_funnel
UNION ALL SELECT 'subscribers', count(*), 6, min(signup_date), max(signup_date) FROM subscribers
UNION ALL SELECT 'payments', count(*), 6, min(transaction_date), max(transaction_date) FROM payments
UNION ALL SELECT 'shipments', count(*), 15, min(order_date), max(order_date) FROM shipments
UNION ALL SELECT 'shipments_raw', count(*), 17, min(order_date), max(order_date) FROM shipments_raw
