WITH exported AS (
    SELECT 'shipments' AS table_name, * FROM shipments
    UNION ALL BY NAME
    SELECT 'shipments_raw' AS table_name, * FROM shipments_raw
),
judged AS (
    SELECT *,
        (
            greatest(length(shipment_id), length(order_id), length(warehouse_id), length(status))
                > 16
            OR greatest(length(region), length(carrier), length(product_line)) > 32
            OR length(warehouse_city) > 64
            OR (table_name = 'shipments' AND status NOT IN ('On-time', 'Late', 'Failed'))
        ) IS NOT TRUE AS loads
    FROM exported
)
SELECT table_name, count(loads) AS rows_read,
    count(*) FILTER (NOT loads) AS rows_rejected,
    count(*) FILTER (loads) AS rows_loaded,
    count(*) FILTER (loads AND warehouse_city IS NULL) AS null_cities,
    min(ship_date::DATE) FILTER (loads) AS first_ship_date,
    max(ship_date::DATE) FILTER (loads) AS last_ship_date
FROM (VALUES ('shipments'), ('shipments_raw')) AS inputs (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
