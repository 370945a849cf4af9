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
SELECT load_timestamp::DATE AS load_day, count(*) AS rows_total,
    sum(no_order_date + no_city + below_zero + too_early + odd_carrier + seen_before)::BIGINT
        AS issues,
    100 - 100 * issues / rows_total AS dq_score_pct,
    100 * issues > 5 * rows_total AS alert
FROM hits
GROUP BY load_day
