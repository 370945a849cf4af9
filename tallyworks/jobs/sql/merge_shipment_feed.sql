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
    WHERE COLUMNS(* EXCLUDE (delivery_date)) IS NOT NULL AND status IN ('On-time', 'Late', 'Failed')
),
changed AS (
    SELECT * FROM fed EXCEPT SELECT * FROM shipments
)
SELECT *, if(shipment_id IN (SELECT shipment_id FROM shipments), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shipments ANTI JOIN changed USING (shipment_id)
