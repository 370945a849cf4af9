SELECT count(*) AS shipments,
    round((100 * avg((status = 'On-time')::INT))::DECIMAL(28,9), 2)::DOUBLE AS on_time_pct,
    round((100 * avg((status = 'Late')::INT))::DECIMAL(28,9), 2)::DOUBLE AS late_pct,
    round((100 * avg((status = 'Failed')::INT))::DECIMAL(28,9), 2)::DOUBLE AS failed_pct,
    round(avg(total_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_lead_time_days,
    round(avg(processing_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_processing_days,
    round(avg(transit_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_transit_days,
    round(avg(shipping_cost)::DECIMAL(28,9), 2)::DOUBLE AS avg_shipping_cost
FROM shipments
