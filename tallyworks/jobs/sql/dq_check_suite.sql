WITH copies AS (
    SELECT count(*) AS n FROM shipments_raw GROUP BY shipment_id
),
metrics AS (
    SELECT count(*) AS rows_total,
        rows_total - count(order_date) AS missing_order_date,
        rows_total - count(warehouse_city) AS missing_warehouse_city,
        rows_total - count(delivery_date) AS missing_delivery_date,
        (100 * avg((order_date IS NULL OR warehouse_city IS NULL)::INT))::DECIMAL(28,9)
            AS critical_null_rate_pct,
        (SELECT count(*) FROM copies WHERE n > 1) AS duplicate_keys,
        rows_total - (SELECT count(*) FROM copies) AS extra_duplicate_rows,
        count(*) FILTER (delivery_date::DATE < order_date) AS bad_date_order,
        count(*) FILTER (shipping_cost < 0) AS negative_cost,
        count(*) FILTER (total_days > 30) AS extreme_lead_time,
        count(*) FILTER (carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local'))
            AS unknown_carrier_rows
    FROM shipments_raw
),
checks (check_name, metric) AS (
    VALUES
        ('completeness', 'rows_total'),
        ('completeness', 'missing_order_date'),
        ('completeness', 'missing_warehouse_city'),
        ('completeness', 'missing_delivery_date'),
        ('completeness', 'critical_null_rate_pct'),
        ('uniqueness', 'rows_total'),
        ('uniqueness', 'duplicate_keys'),
        ('uniqueness', 'extra_duplicate_rows'),
        ('validity', 'bad_date_order'),
        ('validity', 'negative_cost'),
        ('validity', 'extreme_lead_time'),
        ('referential_integrity', 'unknown_carrier_rows')
)
SELECT check_name, metric, round(figure, 3)::DECIMAL(38,3) AS value
FROM checks
LEFT JOIN (FROM metrics UNPIVOT (figure FOR metric IN (COLUMNS(*)))) USING (metric)
