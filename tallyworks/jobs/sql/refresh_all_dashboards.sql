WITH fact AS (
    SELECT i.*, order_date, customer_id, channel, status, product_name, category,
        region, country, segment
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    WHERE status <> 'Cancelled'
)
SELECT 'sales' AS target,
    (SELECT count(*) FROM shop_customers) + (SELECT count(*) FROM shop_products)
        + (SELECT count(*) FROM order_items) + (SELECT count(*) FROM daily_funnel)
        + count(*) AS input_rows,
    max(order_date) AS as_of,
    (SELECT coalesce(sum(gross_revenue), 0)::DOUBLE FROM fact) AS headline
FROM shop_orders
UNION ALL
SELECT 'retention', (SELECT count(*) FROM subscribers) + count(*), max(transaction_date),
    sum(amount) FILTER (
        transaction_date >= (SELECT date_trunc('month', max(transaction_date)) FROM payments)
    )
FROM payments
UNION ALL
SELECT 'operations', (SELECT count(*) FROM shipments_raw) + count(*), max(ship_date),
    100 * avg((status = 'On-time')::INT)
FROM shipments
