WITH firsts AS (
    SELECT * EXCLUDE (ingest_seq, load_timestamp) FROM shipments_raw
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_seq) = 1
),
fed AS (
    SELECT * FROM firsts
    WHERE COLUMNS(* EXCLUDE (delivery_date)) IS NOT NULL AND shipping_cost >= 0
        AND carrier IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local')
        AND status IN ('On-time', 'Late', 'Failed')
        AND (delivery_date IS NULL OR delivery_date >= order_date)
),
merged AS (
    SELECT * FROM fed UNION ALL SELECT * FROM shipments ANTI JOIN fed USING (shipment_id)
),
labelled AS (
    SELECT *, unnest(['warehouse', 'carrier', 'product_line', 'all']) AS dimension,
        unnest([warehouse_id, carrier, product_line, 'all']) AS label
    FROM merged
)
SELECT date_trunc('week', ship_date)::DATE AS week_start, dimension, label, count(*) AS shipments,
    100 * count(*) FILTER (status = 'On-time') / count(*) AS on_time_pct,
    100 * count(*) FILTER (status = 'Failed') / count(*) AS failed_pct,
    avg(processing_days) AS avg_processing_days, avg(transit_days) AS avg_transit_days,
    on_time_pct < 90 AS below_target
FROM labelled
GROUP BY week_start, dimension, label
