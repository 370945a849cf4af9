WITH copies AS (
    SELECT count(*) AS n FROM shipments_raw GROUP BY shipment_id
)
SELECT 'uniqueness' AS check_name, coalesce(sum(n), 0)::BIGINT AS rows_total,
    count(*) FILTER (n > 1) AS duplicate_keys, rows_total - count(*) AS extra_duplicate_rows
FROM copies
