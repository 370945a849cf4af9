WITH copies AS (
    SELECT count(*) AS n FROM shipments_raw GROUP BY shipment_id
),
counts AS (
    SELECT count(*) AS rows_total,
        rows_total - count(order_date) AS n_null_order_date,
        rows_total - count(warehouse_city) AS n_null_wh_city,
        rows_total - count(delivery_date) AS n_null_delivery,
        count(*) FILTER (delivery_date::DATE < order_date) AS n_bad_date,
        count(*) FILTER (shipping_cost < 0) AS n_neg_cost,
        count(*) FILTER (carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local'))
            AS n_unknown_carrier,
        (SELECT count(*) FROM copies WHERE n > 1) AS n_dup_keys
    FROM shipments_raw
)
SELECT * EXCLUDE (hits),
    round((100 - 100 * hits / nullif(rows_total, 0))::DECIMAL(28,9), 3)::DOUBLE AS dq_score_pct
FROM (
    SELECT *,
        n_null_order_date + n_null_wh_city + n_bad_date + n_neg_cost + n_unknown_carrier
            + n_dup_keys AS hits
    FROM counts
)
