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
),
fed AS (
    SELECT * EXCLUDE (ingest_seq, load_timestamp)
        REPLACE (ship_date::DATE AS ship_date, delivery_date::DATE AS delivery_date)
    FROM clean
    WHERE shipment_id IS NOT NULL
),
sides AS (
    SELECT 'feed' AS side, COLUMNS(*)::VARCHAR FROM fed
    UNION ALL BY NAME
    SELECT 'curated' AS side, COLUMNS(*)::VARCHAR FROM shipments
),
unshared AS (
    SELECT shipment_id, name, min(side) AS side
    FROM sides UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (side, shipment_id))))
    GROUP BY shipment_id, name, text
    HAVING count(*) = 1
)
SELECT shipment_id,
    if(count(DISTINCT side) = 2, 'different', 'only_in_' || min(side)) AS finding,
    if(finding = 'different', string_agg(DISTINCT name, ',' ORDER BY name), NULL)
        AS differing_columns
FROM unshared
GROUP BY shipment_id
