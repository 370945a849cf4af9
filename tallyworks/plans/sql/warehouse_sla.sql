SELECT warehouse_id, warehouse_city, count(*) AS shipments,
    round((100 * avg((status = 'On-time')::INT))::DECIMAL(28,9), 2)::DOUBLE AS on_time_pct,
    round(avg(processing_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_processing_days,
    round(avg(transit_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_transit_days,
    round(avg(total_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_lead_time,
    round(avg(shipping_cost)::DECIMAL(28,9), 2)::DOUBLE AS avg_cost,
    CASE
        WHEN 100 * count_if(status = 'On-time') < 80 * count(*) THEN 'critical'
        WHEN 100 * count_if(status = 'On-time') < 90 * count(*) THEN 'warning'
        ELSE 'on_target'
    END AS band
FROM shipments
GROUP BY ALL
