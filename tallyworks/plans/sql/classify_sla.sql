SELECT ingest_seq, shipment_id,
    (epoch_us(delivery_date) - epoch_us(order_date)) / 86400e6 AS lead_days,
    CASE
        WHEN delivery_date IS NULL THEN 'Failed'
        WHEN order_date IS NULL THEN NULL
        WHEN delivery_date > order_date + INTERVAL 7 DAYS THEN 'Late'
        ELSE 'On-time'
    END AS sla_status,
    (sla_status = status) IS TRUE AS agrees
FROM shipments_raw
