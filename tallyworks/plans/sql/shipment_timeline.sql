SELECT shipment_id,
    order_date + to_seconds((processing_days * 86400)::BIGINT) AS shipped_at,
    if(status = 'Failed', NULL, shipped_at + to_seconds((transit_days * 86400)::BIGINT))
        AS delivered_at,
    (processing_days + transit_days)::DECIMAL(38,2) AS timeline_days,
    shipped_at::DATE = ship_date AND delivered_at::DATE IS NOT DISTINCT FROM delivery_date
        AS dates_agree
FROM shipments
