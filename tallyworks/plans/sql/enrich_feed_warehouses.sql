SELECT ingest_seq, shipment_id, f.warehouse_id,
    coalesce(f.warehouse_city, w.warehouse_city) AS warehouse_city,
    coalesce(f.region, w.region) AS region,
    processing_sla_days,
    w.warehouse_id IS NOT NULL AS in_master,
    (f.warehouse_city IS NULL AND w.warehouse_city IS NOT NULL)
        OR (f.region IS NULL AND w.region IS NOT NULL) AS repaired
FROM shipments_raw AS f
LEFT JOIN warehouses AS w ON w.warehouse_id = f.warehouse_id
