SELECT 'referential_integrity' AS check_name,
    count(carrier) - count(*) FILTER (carrier IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local'))
        AS unknown_carrier_rows
FROM shipments_raw
