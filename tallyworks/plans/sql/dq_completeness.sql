SELECT 'completeness' AS check_name, count(*) AS rows_total,
    rows_total - count(order_date) AS missing_order_date,
    rows_total - count(warehouse_city) AS missing_warehouse_city,
    rows_total - count(delivery_date) AS missing_delivery_date,
    round((100 * avg(is_critical::INT))::DECIMAL(28,9), 3)::DOUBLE AS critical_null_rate_pct
FROM (SELECT *, order_date IS NULL OR warehouse_city IS NULL AS is_critical FROM shipments_raw)
