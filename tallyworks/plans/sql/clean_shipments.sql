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
SELECT * FROM clean
