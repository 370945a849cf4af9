WITH per_shipment AS (
    SELECT ship_date::DATE AS ship_day, count(*) AS n,
        (n - count(order_date))
            + (n - count(warehouse_city))
            + count(*) FILTER (delivery_date::DATE < order_date)
            + count(*) FILTER (shipping_cost < 0)
            + count(*) FILTER (carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local'))
            + (n > 1)::INT AS hits
    FROM shipments_raw
    GROUP BY ship_day, shipment_id
)
SELECT ship_day, sum(n)::BIGINT AS rows_total, sum(hits)::BIGINT AS issues,
    round((100 - 100 * issues / rows_total)::DECIMAL(28,9), 3)::DOUBLE AS dq_score_pct,
    dq_score_pct < 95 AS alert
FROM per_shipment
GROUP BY ship_day
