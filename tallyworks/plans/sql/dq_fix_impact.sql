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
judged AS (
    SELECT no_order_date + no_city + below_zero + too_early + odd_carrier + seen_before AS faults,
        seen_before AS is_repeat,
        no_order_date AS missing_order_date,
        no_city AS missing_warehouse_city,
        below_zero AS negative_cost,
        too_early AS delivery_before_order,
        odd_carrier AS unknown_carrier,
        seen_before AS extra_duplicate_rows
    FROM hits
)
SELECT rule, sum(hit)::BIGINT AS hits,
    count(*) FILTER (hit AND faults = 1 AND NOT is_repeat) AS rows_recovered,
    100 - 100 * avg(faults - hit) AS score_if_fixed
FROM judged UNPIVOT (hit FOR rule IN (COLUMNS(* EXCLUDE (faults, is_repeat))))
GROUP BY rule
