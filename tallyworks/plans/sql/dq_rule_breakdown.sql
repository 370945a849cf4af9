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
totals AS (
    SELECT count(*) AS rows_total,
        sum(no_order_date) AS "Missing order_date",
        sum(no_city) AS "Missing warehouse_city",
        sum(no_delivery) AS "Missing delivery_date",
        sum(below_zero) AS "Negative shipping cost",
        sum(too_early) AS "Delivery before order date",
        sum(odd_carrier) AS "Unknown carrier code",
        sum(seen_before) AS "Duplicate shipment_id"
    FROM hits
)
SELECT rule, coalesce(n, 0)::BIGINT AS hits, 100 * n / rows_total AS pct_of_rows
FROM totals UNPIVOT INCLUDE NULLS (n FOR rule IN (COLUMNS(* EXCLUDE (rows_total))))
