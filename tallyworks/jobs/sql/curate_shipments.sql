WITH hits AS (
    SELECT *,
        (order_date IS NULL)::INT AS no_order_date,
        (warehouse_city IS NULL)::INT AS no_city,
        (delivery_date IS NULL)::INT AS no_delivery,
        (shipping_cost < 0 IS TRUE)::INT AS below_zero,
        (delivery_date::DATE < order_date IS TRUE)::INT AS too_early,
        (carrier IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local') IS NOT TRUE)::INT AS odd_carrier,
        (row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_seq) > 1)::INT AS seen_before
    FROM shipments_raw
)
SELECT ingest_seq, shipment_id,
    CASE
        WHEN seen_before THEN 'duplicate'
        WHEN no_order_date OR no_city THEN 'missing_field'
        WHEN below_zero THEN 'negative_cost'
        WHEN odd_carrier THEN 'unknown_carrier'
        WHEN too_early THEN 'delivery_before_order'
        ELSE 'kept'
    END AS outcome
FROM hits
