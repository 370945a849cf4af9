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
),
feed AS (
    SELECT no_delivery,
        no_order_date + no_city + below_zero + too_early + odd_carrier + seen_before AS faults
    FROM hits
),
quality AS (
    SELECT count(*) AS raw_rows, coalesce(sum(faults + no_delivery), 0)::BIGINT AS issues,
        round((100 - 100 * avg(faults + no_delivery))::DECIMAL(28,9), 2)::DOUBLE AS dq_score_pct,
        count(*) FILTER (faults = 0) AS clean_rows,
        round((100 * avg((faults > 0)::INT))::DECIMAL(28,9), 2)::DOUBLE AS dropped_pct
    FROM feed
),
service AS (
    SELECT count(*) AS curated_rows,
        round((100 * avg((status = 'On-time')::INT))::DECIMAL(28,9), 2)::DOUBLE AS on_time_pct,
        round(avg(total_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_lead_time_days
    FROM shipments
)
SELECT * FROM quality POSITIONAL JOIN service
