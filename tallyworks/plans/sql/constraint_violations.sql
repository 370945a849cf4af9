WITH unfilled AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (ingest_seq, delivery_date, load_timestamp)))
    FROM shipments_raw
),
overlong AS (
    SELECT count(*) FILTER (length(shipment_id) > 16) AS shipment_id,
        count(*) FILTER (length(order_id) > 16) AS order_id,
        count(*) FILTER (length(warehouse_id) > 16) AS warehouse_id,
        count(*) FILTER (length(warehouse_city) > 64) AS warehouse_city,
        count(*) FILTER (length(region) > 32) AS region,
        count(*) FILTER (length(carrier) > 32) AS carrier,
        count(*) FILTER (length(product_line) > 32) AS product_line,
        count(*) FILTER (length(status) > 16) AS status
    FROM shipments_raw
)
SELECT 'shipments_raw' AS table_name, 'not_null' AS kind, column_name, violations
FROM unfilled UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'shipments_raw', 'length', column_name, violations
FROM overlong UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'shipments_raw', 'check', 'status', count(*)
FROM shipments_raw WHERE status NOT IN ('On-time', 'Late', 'Failed')
UNION ALL SELECT 'shipments_raw', 'primary_key', 'shipment_id',
    count(shipment_id) - count(DISTINCT shipment_id)
FROM shipments_raw
UNION ALL SELECT 'shop_orders', 'primary_key', 'order_id',
    count(order_id) - count(DISTINCT order_id)
FROM shop_orders
UNION ALL SELECT 'order_items', 'primary_key', 'order_item_id',
    count(order_item_id) - count(DISTINCT order_item_id)
FROM order_items
UNION ALL SELECT 'payments', 'primary_key', 'transaction_id',
    count(transaction_id) - count(DISTINCT transaction_id)
FROM payments
UNION ALL SELECT 'daily_funnel', 'primary_key', 'funnel_date,channel',
    count(*) - count(DISTINCT (funnel_date, channel))
FROM daily_funnel
UNION ALL SELECT 'shop_orders', 'foreign_key', 'customer_id', count(customer_id)
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
UNION ALL SELECT 'order_items', 'foreign_key', 'order_id', count(order_id)
FROM order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'order_items', 'foreign_key', 'product_id', count(product_id)
FROM order_items ANTI JOIN shop_products USING (product_id)
UNION ALL SELECT 'payments', 'foreign_key', 'customer_id', count(customer_id)
FROM payments ANTI JOIN subscribers USING (customer_id)
