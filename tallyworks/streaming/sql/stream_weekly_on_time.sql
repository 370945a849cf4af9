WITH firsts AS (
    SELECT * FROM shipments_raw
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_seq) = 1
),
clean AS (
    SELECT * FROM firsts
    WHERE order_date IS NOT NULL
        AND warehouse_city IS NOT NULL
        AND coalesce(shipping_cost, 0) >= 0
        AND carrier IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local')
        AND (delivery_date IS NULL OR delivery_date::DATE >= order_date)
)
SELECT date_trunc('week', ship_date)::DATE AS week_start, warehouse_id, count(*) AS shipments,
    count(*) FILTER (delivery_date <= order_date + INTERVAL 168 HOURS) AS on_time,
    count(*) - count(delivery_date) AS failed,
    100 * on_time / count(*) AS on_time_pct,
    on_time_pct < 90 AS below_target
FROM clean
WHERE ship_date IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY week_start, warehouse_id
